"""Numeric cells of the exports: call durations and keylog package ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_duration(cleaned: Column | str) -> Column:
    """Whole seconds from a cleaned ``Duration (Sec)`` cell by digit concatenation.

    Every character that is not an ASCII digit is deleted and the rest is read as a decimal
    number, so '2 Min & 5 Sec' gives 25 and '1.5' gives 15. A NULL cell or one without ASCII
    digits gives 0; a value beyond the 64-bit range gives NULL.
    """
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    digits = F.regexp_replace(F.coalesce(c, F.lit("")), "[^0-9]", "")
    return F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))


def parse_package_id(cleaned: Column | str) -> Column:
    """64-bit package id from a cleaned cell: an optional sign and ASCII digits, else NULL."""
    c = F.col(cleaned) if isinstance(cleaned, str) else cleaned
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("long"))
