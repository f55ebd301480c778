"""Removal of repeated rows inside one file, keeping the first copy.

Rows are repeats when they share ``file_id`` and are equal in the given columns, NULL equal to
NULL. This is an aggregation, not a window: Spark combines repeats map-side before the shuffle,
so a file or a group of copies holding a large share of all rows never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cells_hash(columns: list[str], salt: str) -> Column:
    """64-bit hash of a row's cells, NULL told apart from every text. Two salts make 128 bits."""
    parts: list[Column] = [F.lit(salt)]
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def first_of_repeats(df: DataFrame, key_cols: list[str], file_col: str = "file_id", order_col: str = "line_no") -> DataFrame:
    """One row per (file, key_cols) group: the one with the lowest ``order_col``.

    Columns other than the keys are taken from that first row, so the output has the input's
    columns in the input's order.
    """
    keys = [file_col, *key_cols]
    rest = [c for c in df.columns if c not in keys and c != order_col]
    first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("__first")
    grouped = df.groupBy(*keys).agg(first)
    return grouped.select(
        *[F.col(f"__first.{c}").alias(c) if c not in keys else F.col(c) for c in df.columns]
    )
