"""Shards of even size that keep linked documents together, by balanced label propagation.

Two documents are linked when they share a hub, such as an equal text. Every document starts in a shard
picked by hash. In each round it turns to the shard that holds most of its neighbours, by size, as far as the
shard's quota allows; documents without links fill up what is left, so that sizes come out even. Neighbours
are counted per hub and shard, never pair by pair, and only sums per shard reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.session import new_folder

SHARDS = 8
ROUNDS = 6
#: Share of a shard that linked documents may fill while they move.
FULL = 0.98
#: Share that linked documents keep in a shard which they overfilled.
EASED = 0.95
#: Hubs over this share of a shard move document by document, others as a whole.
LARGE_HUB = 1 / 64


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to the shared folder and read back, so that later rounds never repeat earlier ones."""
    path = new_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _lot(*values: Column | str) -> Column:
    """A number from 0 to 1 drawn by hash."""
    return F.pmod(F.xxhash64(*values), F.lit(1 << 30)) / float(1 << 30)


def in_order(rows: DataFrame, order: list[Column], size: str = "size") -> DataFrame:
    """``rows`` with ``place``, counted from 0 in ``order``, and ``before``, the sizes of all rows ahead added up."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = before = 0
        for batch in batches:
            sizes = np.asarray(batch.column(batch.schema.get_field_index(size)))
            ends = before + np.cumsum(sizes)
            columns = [*batch.columns, pa.array(place + np.arange(len(sizes))), pa.array(ends - sizes)]
            place, before = place + len(sizes), int(ends[-1]) if len(ends) else before
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "place", "before"])

    added = [T.StructField("place", T.LongType()), T.StructField("before", T.LongType())]
    counted = rows.orderBy(*order).mapInArrow(count, T.StructType([*rows.schema.fields, *added]))
    parts = _stored(counted.withColumn("part", F.spark_partition_id()), "shard-order")
    totals = sorted(parts.groupBy("part").agg(F.count(F.lit(1)), F.sum(size)).collect())
    starts, place, before = [], 0, 0
    for part, number, total in totals:
        starts.append((part, place, before))
        place, before = place + number, before + total
    offsets = rows.sparkSession.createDataFrame(starts, "part int, place_0 long, before_0 long")
    return parts.join(F.broadcast(offsets), "part").select(
        *rows.columns, (F.col("place") + F.col("place_0")).alias("place"), (F.col("before") + F.col("before_0")).alias("before")
    )


def _loads(placed: DataFrame, shards: int) -> list[int]:
    """The size of every shard."""
    found = {r[0]: r[1] for r in placed.groupBy("shard").agg(F.sum("size")).collect()}
    return [found.get(k, 0) for k in range(shards)]


def _fill(free: DataFrame, loads: list[int], capacity: float, shards: int) -> DataFrame:
    """Deal ``free`` nodes out in proportion to the space that each shard has left."""
    total = free.agg(F.sum("size")).first()[0] or 0
    space = np.maximum(0.0, capacity - np.array(loads)) + 1e-9
    ends = (np.cumsum(space) * total / space.sum()).tolist()
    middle = F.col("before") + F.col("size") / 2
    shard = sum((F.when(middle >= end, 1).otherwise(0) for end in ends[:-1]), F.lit(0))
    return in_order(free, [F.xxhash64("node"), F.col("node")]).select("node", "size", shard.alias("shard"))


def _votes(members: DataFrame, shards: int) -> DataFrame:
    """Per node the size of its neighbours in every shard (itself included) and what it draws lots by.

    Hubs of over a thousandth of the members, fewer than a thousand, are sent to their members; the others
    meet them in a shuffle.
    """
    held = F.array(*[F.sum(F.when(F.col("shard") == k, F.col("size")).otherwise(0)) for k in range(shards)])
    hubs = members.groupBy("hub", "large").agg(held.alias("held"))
    votes = members.where("large").join(F.broadcast(hubs.where("large").drop("large")), "hub").unionByName(
        members.where("NOT large").join(hubs.where("NOT large").drop("large"), "hub")
    )
    together = F.array(*[F.sum(F.col("held")[k]) for k in range(shards)])
    return votes.groupBy("node", "size", "shard").agg(together.alias("held"), F.min("hub").alias("hub"), F.max("hub_size").alias("hub_size"))


def propagate(nodes: DataFrame, links: DataFrame, capacity: float, shards: int = SHARDS) -> DataFrame:
    """(node, size, shard) of every linked node, moved towards its neighbours.

    ``nodes`` has ``node`` and ``size``, ``links`` has ``node`` and ``hub``; a hub with a single node links nothing.
    """
    spark = nodes.sparkSession
    members = links.join(nodes, "node")
    hubs = _stored(members.groupBy("hub").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("hub_size")).where("n > 1"), "shard-hubs")
    count = hubs.agg(F.sum("n")).first()[0]
    if not count:
        return spark.createDataFrame([], "node long, size long, shard int")
    large = F.broadcast(hubs.where(F.col("n") * 1000 > count).drop("n"))
    small = hubs.where(F.col("n") * 1000 <= count).drop("n")
    links = _stored(
        links.join(large, "hub").withColumn("large", F.lit(True)).unionByName(
            links.join(large, "hub", "left_anti").join(small, "hub").withColumn("large", F.lit(False))
        ),
        "shard-links",
    )
    placed = nodes.join(links.select("node").distinct(), "node").select("node", "size", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))
    placed = _stored(placed, "shard-round")
    for step in range(ROUNDS):
        room = [max(0.0, FULL * capacity - load) for load in _loads(placed, shards)]
        # A full shard takes nobody in, but keeps whom it has.
        choices = F.array(*[
            F.struct(
                F.when(F.lit(room[k] > capacity / 1000) | (F.col("shard") == k), F.col("held")[k]).otherwise(-1).alias("held"),
                F.xxhash64("hub", F.lit(k)).alias("lot"),
                F.lit(k).alias("shard"),
            )
            for k in range(shards)
        ])
        # Small hubs go first and whole; large ones are dealt out document by document into what is left.
        whole = F.col("hub_size") <= LARGE_HUB * capacity
        wishes = _stored(
            _votes(links.join(placed, "node"), shards).select(
                "node", "size", "shard", F.array_max(choices)["shard"].alias("wish"), whole.alias("whole"),
                F.when(whole, _lot("hub", F.lit(step))).otherwise(_lot("node", F.lit(step))).alias("lot"),
            ),
            "shard-wishes",
        )
        asked = {(r.wish, r.whole): r["size"] for r in wishes.where("wish != shard").groupBy("wish", "whole").agg(F.sum("size").alias("size")).collect()}
        if not asked:
            break
        quota = {}
        for k in range(shards):
            first = asked.get((k, True), 0)
            quota[k, True] = min(1.0, room[k] / first) if first else 1.0
            rest = asked.get((k, False), 0)
            quota[k, False] = min(1.0, max(0.0, room[k] - first) / rest) if rest else 1.0
        share = F.create_map(*[F.lit(x) for k in range(shards) for x in (k, quota[k, True])])[F.col("wish")]
        rest = F.create_map(*[F.lit(x) for k in range(shards) for x in (k, quota[k, False])])[F.col("wish")]
        moves = F.col("lot") < F.when(F.col("whole"), share).otherwise(rest)
        placed = _stored(wishes.select("node", "size", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")), "shard-round")
    return placed


def assign_shards(nodes: DataFrame, links: DataFrame, shards: int = SHARDS) -> DataFrame:
    """(node, size, shard, slot): every node in a shard, slots counting from 0 in each.

    ``nodes`` has a unique ``node`` and a ``size`` of at least 1. Shards differ from the mean by about the size of
    one node at most, unless a single node is larger than a shard.
    """
    total = nodes.agg(F.sum("size")).first()[0]
    if total is None:
        return nodes.sparkSession.createDataFrame([], "node long, size long, shard int, slot long")
    capacity = total / shards
    placed = propagate(nodes, links, capacity, shards)
    loads = _loads(placed, shards)
    # A shard that hashing alone had overfilled gives up a little more than its surplus, dealt out like free documents.
    surplus = F.create_map(*[F.lit(x) for k in range(shards) for x in (k, 1 - EASED * capacity / loads[k] if loads[k] > capacity else 0.0)])
    stays = _stored(placed.where(_lot("node", F.lit("surplus")) >= surplus[F.col("shard")]), "shard-fixed")
    free = _stored(nodes.join(stays, "node", "left_anti").select("node", "size"), "shard-free")
    mean = free.agg(F.avg("size")).first()[0] or 0
    # Small documents come last, so that they even out what the large ones leave uneven.
    for part in (free.where(F.col("size") > mean), free.where(F.col("size") <= mean)):
        stays = _stored(stays.unionByName(_fill(part, _loads(stays, shards), capacity, shards)), "shard-filled")
    everyone = in_order(stays, [F.col("shard"), F.col("node")])
    first = everyone.groupBy("shard").agg(F.min("place").alias("first"))
    return everyone.join(F.broadcast(first), "shard").select("node", "size", "shard", (F.col("place") - F.col("first")).alias("slot"))


def sharded_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """(key, size, text_crc32, law, shard, slot, grown_shard) of every document, with equal texts linked.

    A document's size is its UTF-8 length plus 1. The law is ``bytes``: shards are even in size, not in rows.
    Since a document's shard depends on its neighbours, no shard can be named for a grown number of shards, and
    ``grown_shard`` is null. Null texts count as empty; repeated keys and rows each keep a place of their own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = _stored(
        docs.select(
            F.monotonically_increasing_id().alias("node"),
            F.col(key).alias("key"),
            (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("hub"),
        ),
        "shard-documents",
    )
    placed = assign_shards(rows.select("node", "size"), rows.select("node", F.xxhash64("hub", "text_crc32", "size").alias("hub")), shards)
    return rows.select("node", "key", "text_crc32").join(placed, "node").select(
        F.col("key").alias(key), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
