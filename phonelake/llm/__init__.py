"""Operators for preparing language-model training text, each one Spark job over whole tables."""
