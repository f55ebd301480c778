"""Get-or-create resolution of natural keys (contact names, location texts) to surrogate ids.

Facts carry a natural key; the dimension maps keys to ids, several ids possibly sharing a key.
A key resolves to the lowest id holding it. Keys not yet in the dimension become new dimension
rows, numbered consecutively above the dimension's maximum in order of their first appearance.

The fact table is first reduced to one row per distinct key (a map-side combined aggregation,
so hot keys such as the phone owner never gather in one task) and only that per-key table is
joined with the dimension. The caller joins the facts with the returned key table; Spark's
adaptive execution broadcasts it when it is small and splits skewed partitions when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phonelake.operators.keys import numbered


def resolve_keys(
    facts: DataFrame,
    key: str,
    arrival: list[str],
    dim: DataFrame,
    dim_key: str,
    dim_id: str,
    start: int,
    carry: dict[str, Column] | None = None,
) -> tuple[DataFrame, DataFrame, int]:
    """Resolve ``facts[key]`` against ``dim``.

    ``arrival`` names the columns of the total arrival order of facts; ``carry`` maps column
    names to expressions over a fact row whose values, taken from the key's first row,
    describe a new dimension row. Returns ``(keys, created)``: ``keys`` has ``key``, ``dim_id`` and
    ``created`` for every non-NULL key of the facts; ``created`` holds the new dimension rows
    with ``dim_id``, ``key`` and the carried columns, ids starting at ``start + 1``.
    """
    carry = carry or {}
    carried = [expr.alias(name) for name, expr in carry.items()]
    order = [F.col(a).alias(f"__a{i}") for i, a in enumerate(arrival)]
    first = F.min(F.struct(*order, *carried)).alias("__first")
    distinct_keys = facts.where(F.col(key).isNotNull()).groupBy(key).agg(first)
    lookup = dim.where(F.col(dim_key).isNotNull()).groupBy(F.col(dim_key).alias(key)).agg(
        F.min(dim_id).alias("__found")
    )
    matched = distinct_keys.join(lookup, key, "left")
    missing = matched.where(F.col("__found").isNull())
    created, last = numbered(
        missing.select(key, "__first"),
        [F.col(f"__first.__a{i}") for i in range(len(arrival))],
        dim_id,
        start,
    )
    created = created.select(dim_id, key, *[F.col(f"__first.{n}").alias(n) for n in carry])
    keys = matched.where(F.col("__found").isNotNull()).select(
        key, F.col("__found").alias(dim_id), F.lit(False).alias("created")
    ).unionByName(created.select(key, dim_id, F.lit(True).alias("created")))
    return keys, created, last
