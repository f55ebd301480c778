"""Consecutive 64-bit ids (or ranks) in a total order, without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are range-partitioned
and sorted by the order, each row records its partition and its position inside it, and the
result is checkpointed to the shared folder so both later passes see identical partitions. One
small aggregate gives the row count of every partition (one number per partition reaches the
driver), and each row's id is ``start`` plus the rows of all earlier partitions plus its own
position. The ids run ``start + 1 .. start + N`` with no gap or repeat and do not depend on how
the input was split, provided the order is total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PID = "__pl_pid"
_POS = "__pl_pos"


def with_consecutive_ids(df: DataFrame, order: list[Column], id_col: str, start: int = 0) -> DataFrame:
    """Add ``id_col`` = start + 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique column).
    """
    return numbered(df, order, id_col, start)[0]


def numbered(df: DataFrame, order: list[Column], id_col: str, start: int = 0) -> tuple[DataFrame, int]:
    """:func:`with_consecutive_ids` plus the last id given (``start`` when there are no rows)."""
    ranked = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().cast("long").alias(_PID),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias(_POS),
    )
    fixed = ranked.checkpoint(eager=True)
    counts = {r[0]: r[1] for r in fixed.groupBy(_PID).count().collect()}
    offsets = []
    running = int(start)
    for pid in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(pid, 0)
    if not offsets:
        return fixed.select(*df.columns, F.lit(None).cast("long").alias(id_col)).limit(0), int(start)
    base = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col(_PID).cast("int") + 1)
    return fixed.select(*df.columns, (base + F.col(_POS) + 1).alias(id_col)), running
