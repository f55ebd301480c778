"""Jobs over the landing data and the stored tables."""
