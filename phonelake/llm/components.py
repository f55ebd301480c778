"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _neighbours_to_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Point every neighbour of a node at the node's least neighbour."""
    joined = links.join(least, "a")
    return joined.where("b != least").select(F.greatest("b", "least").alias("a"), F.least("b", "least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the least node it can reach.

    Links are rewritten until every node points straight at its root: in turn the larger
    neighbours of each node, then the smaller ones, move to the node's least neighbour. A node
    with very many links only ever contributes one minimum per task, and the number of rounds
    grows with the logarithm of the longest chain. Each round is checkpointed.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = _neighbours_to_least(both.where("b > a"), least).unionAll(
            least.where("a != least").select("a", F.col("least").alias("b"))
        ).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        links = (
            _neighbours_to_least(larger, least)
            .unionAll(least.select("a", F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select("b", "b").distinct()
            )
        state = now
