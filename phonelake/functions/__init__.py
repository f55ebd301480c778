"""Column expressions: cell cleaning, export time and duration parsing, display fields."""

from phonelake.functions.cells import NULL_TOKENS, clean_cell, clean_columns, collapse_spaces, normalize_header_name
from phonelake.functions.display import (
    clock_time,
    direction,
    handle,
    initial,
    initials,
    like_folded,
    long_time,
    null_as_empty,
    preview,
)
from phonelake.functions.numbers import parse_duration, parse_package_id
from phonelake.functions.times import parse_export_time

__all__ = [
    "NULL_TOKENS",
    "clean_cell",
    "clean_columns",
    "collapse_spaces",
    "normalize_header_name",
    "parse_export_time",
    "parse_package_id",
    "long_time",
    "clock_time",
    "initial",
    "initials",
    "preview",
    "direction",
    "handle",
    "null_as_empty",
    "like_folded",
]
