"""Near-duplicate documents by SimHash fingerprints, searched with vantage-point trees.

A fingerprint bit is set when it is set in over half of the hashes of a text's word shingles.
Fingerprints are cut into one band of bits more than may differ, so any two that are near agree in
at least one band. Each band value is a cell, searched with a vantage-point tree: a node sends those
within its radius of its vantage point one way and the rest the other. By the triangle inequality only
fingerprints near a radius can have partners on its far side, so just those also visit the other side
as guests, down to small leaves, where distances are compared exactly. Cells too common for one task
are first cut into shards by the top of such a tree, built from a bounded sample. Every search reports
one link per fingerprint and group rather than all pairs, so large groups of near copies stay cheap.

Null and empty texts have fingerprint zero and are linked like any other. Texts with fewer words
than a shingle count as one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from phonelake.llm.components import connected_components
from phonelake.llm.words import mix, row_slices, text_buffers
from phonelake.session import new_folder

SHINGLE_WORDS, MAX_BITS = 4, 4
#: Most bits of a band that tell cells apart, and about how many rows are searched in one call.
BAND_BITS, BUCKET_ROWS = 13, 100_000
#: Of the tree that cuts common cells: fingerprints it is built from, its depth, and the most a shard holds.
SAMPLE_ROWS, DEPTH, SHARD_ROWS = 8192, 6, 200_000
#: Bits of a cell number that count the blocks of a shard.
BLOCK_BITS = 24
_LEAF = 256


def _shingle_hashes(data: bytes, size: int) -> list[int]:
    words = data.lower().split()
    if len(words) <= size:
        return [xxh64_intdigest(b" ".join(words), 42)] if words else []
    return [xxh64_intdigest(b" ".join(s), 42) for s in zip(*(words[k:] for k in range(size)))]


def fingerprints(texts: pa.Array, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of every text."""
    data, offsets = text_buffers(texts)
    out = np.zeros(len(texts), np.uint64)
    for lo, hi in row_slices(offsets, 1 << 20):
        hashes = [_shingle_hashes(data[a:b].tobytes(), size) for a, b in zip(offsets[lo:hi], offsets[lo + 1 : hi + 1])]
        counts = np.array([len(h) for h in hashes])
        filled = np.flatnonzero(counts)
        if not len(filled):
            continue
        bits = np.unpackbits(np.array([x for h in hashes for x in h], ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(counts) - counts)[filled]
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
        out[lo + filled] = np.packbits(2 * ones > counts[filled, None], axis=1).view(">u8")[:, 0]
    return out


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    """Number of differing bits."""
    return np.bitwise_count(a ^ b)


@dataclass
class Node:
    """Inner: fingerprints within ``radius`` bits of ``point``; leaves have a shard number only."""

    shard: int = -1
    point: np.uint64 = np.uint64(0)
    radius: int = 0
    inner: Node | None = None
    outer: Node | None = None


def _vantage(values: np.ndarray) -> tuple[np.uint64, np.ndarray]:
    """Of a few values, the one whose distances spread most, and the distances from it."""
    tried = [(v, distance(values, v)) for v in values[:: max(1, len(values) // 8)][:8]]
    return max(tried, key=lambda x: x[1].std())


def build_tree(sample: np.ndarray, depth: int = DEPTH) -> Node:
    """A vantage-point tree over the sample, with at most ``2**depth`` shards."""
    count = 0

    def grow(values: np.ndarray, level: int) -> Node:
        nonlocal count
        if level and len(values) > 1:
            point, far = _vantage(values)
            radius = int(np.median(far))
            radius -= radius == far.max()
            if radius >= far.min():
                near = far <= radius
                return Node(-1, point, radius, grow(values[near], level - 1), grow(values[~near], level - 1))
        count += 1
        return Node(count - 1)

    return grow(sample, depth)


def split(own: np.ndarray, guests: np.ndarray, point: np.uint64, radius: int, reach: int):
    """Own fingerprints and guests of both sides. Those just inside visit the outer side as guests."""
    far, guests_far = distance(own, point).astype(int), distance(guests, point).astype(int)
    near = far <= radius
    visiting = np.concatenate([guests[guests_far > radius - reach], own[near & (far > radius - reach)]])
    return (own[near], guests[guests_far <= radius + reach]), (own[~near], visiting)


def shards_of(node: Node, own: np.ndarray, guests: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(shard, its own fingerprints, its guests) for a batch of fingerprints."""
    if node.inner is None:
        yield node.shard, own, guests
    elif len(own) or len(guests):
        inner, outer = split(own, guests, node.point, node.radius, reach)
        yield from shards_of(node.inner, *inner, reach)
        yield from shards_of(node.outer, *outer, reach)


def _unite(n: int, a: np.ndarray, b: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
    """Least index each of ``n`` nodes can reach over the links."""
    labels = np.arange(n) if labels is None else labels
    while True:
        x, y = labels[a], labels[b]
        open_links = x != y
        if not open_links.any():
            return labels
        a, b, x, y = a[open_links], b[open_links], x[open_links], y[open_links]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _search(own: np.ndarray, guests: np.ndarray, reach: int, found: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Collect links that join all own fingerprints and guests within ``reach`` of each other."""
    if not len(own) or len(own) + len(guests) < 2:
        return
    if len(own) > _LEAF:
        point, far = _vantage(own)
        radius = int(np.median(far))
        radius -= radius == far.max()
        if radius >= far.min():
            for side in split(own, guests, point, radius, reach):
                _search(*side, reach, found)
            return
    everyone = np.concatenate([own, guests])
    labels = None
    for lo in range(0, len(own), _LEAF):
        a, b = np.nonzero(distance(own[lo : lo + _LEAF, None], everyone[None, lo:]) <= reach)
        if (a != b).any():
            labels = _unite(len(everyone), a + lo, b + lo, labels)
    if labels is not None:
        moved = np.flatnonzero(labels != np.arange(len(labels)))
        found.append((everyone[moved], everyone[labels[moved]]))


def links_in_shard(own: np.ndarray, guests: np.ndarray, reach: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (fingerprint, representative) that connect every group within the shard."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    _search(np.unique(own), np.unique(guests), reach, found)
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    a, b = (np.concatenate(x) for x in zip(*found))
    values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    labels = _unite(len(values), at[: len(a)], at[len(a) :])
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return values[moved], values[labels[moved]]


def band_cells(values: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """One cell number per fingerprint and band; two within ``reach`` bits share a cell in some band."""
    edges = np.arange(reach + 2) * 64 // (reach + 1)
    for band, (low, high) in enumerate(zip(edges, edges[1:])):
        bits = min(high - low, BAND_BITS)
        yield (values >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64) + (band << BAND_BITS)


def cell_links(cells: np.ndarray, held: np.ndarray, guest: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """The links of :func:`links_in_shard` for each of many cells at once."""
    order = np.argsort(cells, kind="stable")
    held, guest = held[order], guest[order]
    first = np.flatnonzero(np.diff(cells[order], prepend=-1))
    found = [(held[:0], held[:0])]
    for a, b in zip(first, np.append(first[1:], len(held))):
        if b - a > 1:
            found.append(links_in_shard(held[a:b][~guest[a:b]], held[a:b][guest[a:b]], reach))
    left, right = zip(*found)
    return np.concatenate(left), np.concatenate(right)


def near_links(distinct: DataFrame, reach: int = MAX_BITS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``reach`` bits."""
    values = lambda batch: np.asarray(batch.column(0)).view(np.uint64)
    empty = np.zeros(0, np.uint64)

    def count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(reach + 1 << BAND_BITS, np.int64)
        for batch in batches:
            for cells in band_cells(values(batch), reach):
                total += np.bincount(cells, minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    def sizes(function) -> dict[int, int]:
        """Rows per cell; there are at most ``reach + 1 << BAND_BITS`` cells, or a tree's shards for each common one."""
        counted = distinct.select("fingerprint").mapInArrow(function, "cell long, n long")
        return {r["cell"]: r["n"] for r in counted.groupBy("cell").agg(F.sum("n").alias("n")).collect()}

    held = sizes(count_cells)
    buckets = 1 + sum(held.values()) // BUCKET_ROWS
    common = np.array(sorted(cell for cell, n in held.items() if n > shard_rows), np.int64)
    tree, blocks = Node(0), {}

    def shards(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(cell, own fingerprints, guests) for each shard of each common cell."""
        for cells in band_cells(values(batch), reach):
            for cell in np.intersect1d(cells, common):
                for shard, own, guests in shards_of(tree, values(batch)[cells == cell], empty, reach):
                    yield int(cell << DEPTH) + shard, own, guests

    def count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"cell": shard, "n": len(own)} for shard, own, _ in shards(batch)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("cell", pa.int64()), ("n", pa.int64())]))

    if len(common):
        sample = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_ROWS).toPandas()
        tree = build_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64))
        blocks = {shard: 1 + n // shard_rows for shard, n in sizes(count_shards).items()}

    def rows(cells: np.ndarray, held: np.ndarray, guest: np.ndarray) -> pa.RecordBatch:
        bucket = (mix(cells.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        return pa.RecordBatch.from_arrays([*map(pa.array, (bucket, cells, held.view(np.int64), guest))], ["bucket", "cell", "fingerprint", "guest"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send fingerprints to their cells; a shard too large for one task is cut in blocks that guests all visit."""
        for batch in batches:
            for cells in band_cells(values(batch), reach):
                few = ~np.isin(cells, common)
                yield rows(cells[few] << DEPTH + BLOCK_BITS, values(batch)[few], np.zeros(few.sum(), bool))
            for shard, own, guests in shards(batch):
                n = blocks.get(shard, 1)
                home = own % np.uint64(n)
                for block in range(n):
                    visits = np.concatenate([guests, own[home < block]])
                    everyone = np.concatenate([own[home == block], visits])
                    cells = np.full(len(everyone), (shard << BLOCK_BITS) + block, np.int64)
                    yield rows(cells, everyone, np.arange(len(everyone)) >= len(everyone) - len(visits))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        a, b = cell_links(group["cell"].to_numpy(), group["fingerprint"].to_numpy(np.int64).view(np.uint64), group["guest"].to_numpy(bool), reach)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = distinct.select("fingerprint").mapInArrow(deal, "bucket long, cell long, fingerprint long, guest boolean")
    return dealt.groupBy("bucket").applyInPandas(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``, the least key of its group.

    Documents are in one group when a chain of fingerprints joins them, each at most ``max_bits``
    bits from the next. Null keys are passed over when the least is sought.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = fingerprints(batch.column(1), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], [key, "fingerprint"])

    schema = T.StructType([docs.schema[key], T.StructField("fingerprint", T.LongType())])
    marked = docs.select(key, text).mapInArrow(hashed, schema).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min(key).alias("first")).checkpoint()
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")).checkpoint()
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = rooted.join(groups, "root").select("fingerprint", "component_id")
    return marked.join(labels, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_near_duplicates(docs: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """One document of each group, with all its columns: the one with the least key.

    Rows are told apart by themselves, not by their keys: of rows that share the least key one
    stays, and a row without a key stays when no row of its group has one.
    """
    path = new_folder(docs.sparkSession, "numbered")  # written, as row numbers differ from run to run
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = docs.sparkSession.read.parquet(path)
    order = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.col("__row").alias("row"))
    groups = near_duplicates(numbered.withColumn("__order", order), "__order", **options)
    kept = groups.where(F.col("__order.row") == F.col("component_id.row")).select(F.col("__order.row").alias("__row"))
    return numbered.join(kept, "__row", "left_semi").select(docs.columns)
