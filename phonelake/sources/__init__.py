"""Sources: the landing manifest and row tables, and readers for CSV and XLSX export files."""

from phonelake.sources.landing import Landing, read_landing
from phonelake.sources.manifest import (
    admit_files,
    classify_files,
    header_layouts,
    normalize_headers,
    route_by_header,
)

__all__ = [
    "Landing",
    "read_landing",
    "classify_files",
]
