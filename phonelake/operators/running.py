"""Running values within keys of any size.

A window function takes all rows of a key into one task. Here rows are range-partitioned by key and
order, so a large key spans many tasks; each computes its own part, and only one value per task, that of the key it
shares with the next, is carried on by Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PID, _POS, _VALUE = "__run_pid", "__run_pos", "__run_value"


def running(df: DataFrame, keys: list[str], order: list[Column], name: str, value: Column, how: str = "sum") -> DataFrame:
    """``df`` with ``name``: what ``value`` comes to over the rows of the same keys up to and including each row.

    ``how`` is ``sum`` for whole numbers or ``last`` for the last value that is not NULL. ``order`` must be total
    within the keys for the result not to depend on how rows were split.
    """
    ranked = df.withColumn(_VALUE, value.cast("long") if how == "sum" else value).orderBy(*keys, *order)
    fixed = ranked.select("*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_POS)).checkpoint()
    value_type = fixed.schema[_VALUE].dataType
    key = F.struct(*keys).alias("key")
    total = F.sum(_VALUE) if how == "sum" else F.max_by(_VALUE, F.when(F.col(_VALUE).isNotNull(), F.col(_POS)))
    parts = fixed.groupBy(_PID, *keys).agg(total.alias("total"), F.min(_POS).alias("first"), F.max(_POS).alias("last"))
    ends = F.struct(key, "total", "last")
    found = parts.groupBy(_PID).agg(F.min_by(ends, "first").alias("head"), F.max_by(ends, "first").alias("tail")).collect()

    carried, held, before = [], None, None
    for row in sorted(found, key=lambda r: r[_PID]):
        head, tail = row["head"], row["tail"]
        joined = held is not None and head["key"] == held
        if joined and before is not None:
            carried.append((row[_PID], head["last"], before))
        if head["key"] != tail["key"]:
            before = tail["total"]
        elif joined:
            before = _both(before, tail["total"], how)
        else:
            before = tail["total"]
        held = tail["key"]
    schema = T.StructType([T.StructField(_PID, T.IntegerType()), T.StructField("__until", T.LongType()), T.StructField("__before", value_type)])
    carry = F.broadcast(df.sparkSession.createDataFrame(carried, schema))

    inside = Window.partitionBy(_PID, *keys).orderBy(_POS)
    own = F.sum(_VALUE).over(inside) if how == "sum" else F.last(_VALUE, ignorenulls=True).over(inside)
    rows = fixed.withColumn(_VALUE, own).join(carry, _PID, "left")
    earlier = F.when(F.col(_POS) <= F.col("__until"), F.col("__before"))
    if how == "sum":
        result = F.coalesce(_VALUE, F.lit(0).cast("long")) + F.coalesce(earlier, F.lit(0).cast("long"))
    else:
        result = F.coalesce(F.col(_VALUE), earlier)
    return rows.select(*df.columns, result.alias(name))


def _both(before, total, how: str):
    if how == "sum":
        return (before or 0) + (total or 0)
    return before if total is None else total
