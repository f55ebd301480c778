"""Approximate nearest neighbours by largest inner product, over robust-pruned directed graphs.

Distinct vectors are dealt over shards by direction, and each shard links its vectors in a graph: greedy
searches from a central vector propose neighbours, and of these a node keeps the ones that no kept
neighbour is much closer to, so edges stay diverse. Edges also lead back, first to the nodes that fewest
others lead to, so that every vector can be reached. Queries go to the shards whose directions are closest and
search their graphs with a beam. The scores returned are recomputed in double precision from the original
vectors.

Vectors that are null, empty, zero, or hold null or non-finite components take no part. Only vectors
of equal length are compared. Equal vectors are one node that carries their smallest keys, which
are all that a top-k can hold; ties go to the smaller key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most edges of a node, candidates kept while building and searching, nodes expanded at once.
DEGREE, BUILD_BEAM, SEARCH_BEAM, WIDTH = 32, 64, 256, 8
#: How much closer a kept neighbour must be to a candidate to make it redundant.
SLACK = 1.2
SHARD_ROWS = 8192
#: Directions that a query visits, and the most vectors and bytes that directions are learned from.
PROBES, SAMPLE_ROWS, SAMPLE_BYTES = 16, 1 << 17, 1 << 26
_BATCH = 512


def _directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1; scaled first, so that no square overflows or vanishes."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Graph:
    """The vectors of one shard and the edges between them.

    Edges are chosen by direction alone, since a large inner product needs a close direction first. Chosen by
    inner product, they would lead to the longest vectors only.
    """

    def __init__(self, vectors: np.ndarray):
        self.exact = vectors
        self.points = _directions(vectors).astype(np.float32)
        n = len(vectors)
        self.entry = int((self.points @ self.points.mean(0)).argmax())
        rng = np.random.default_rng(n)
        self.edges = rng.integers(0, n, (n, min(DEGREE, n))).astype(np.int32)
        for slack in (1.0, SLACK):
            for part in np.array_split(rng.permutation(n), 1 + n // _BATCH):
                self._relink(part, slack)
        self._lead_back()
        longest = np.abs(vectors).max()
        self.points = (vectors / longest).astype(np.float32)
        self.entry = int(np.einsum("ij,ij->i", self.points, self.points).argmax())

    def _lead_back(self) -> None:
        """Give every node up to DEGREE edges to nodes that lead to it, those with fewest edges to them first."""
        n, width = self.edges.shape
        source, target = np.repeat(np.arange(n), width), self.edges.ravel()
        source, target = source[source != target], target[source != target]
        order = np.lexsort((np.bincount(target, minlength=n)[source], target))
        source, target = source[order], target[order]
        place = np.arange(len(target)) - np.searchsorted(target, np.arange(n))[target]
        back = np.repeat(np.arange(n, dtype=np.int32)[:, None], width, axis=1)
        back[target[place < width], place[place < width]] = source[place < width]
        self.edges = np.concatenate([self.edges, back], axis=1)

    def _far(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Squared distance of each row of ``a`` to its candidates ``b``."""
        return np.maximum(2 * (1 - np.einsum("id,ijd->ij", a, b)), 0)

    def _relink(self, nodes: np.ndarray, slack: float) -> None:
        found, _ = self.search(self.points[nodes], BUILD_BEAM)
        self.edges[nodes] = self._prune(nodes, np.concatenate([found, self.edges[nodes]], axis=1), slack)
        # every new neighbour is offered the way back
        source, target = np.repeat(nodes, self.edges.shape[1]), self.edges[nodes].ravel()
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        owners, first, counts = np.unique(target, return_index=True, return_counts=True)
        for lo in range(0, len(owners), _BATCH):
            own, size = owners[lo : lo + _BATCH], counts[lo : lo + _BATCH]
            offered = np.repeat(own[:, None], size.max(), axis=1)
            row = np.repeat(np.arange(len(own)), size)
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            offered[row, place] = source[first[lo] : first[lo] + size.sum()]
            self.edges[own] = self._prune(own, np.concatenate([self.edges[own], offered], axis=1), slack)

    def _prune(self, nodes: np.ndarray, candidates: np.ndarray, slack: float) -> np.ndarray:
        """Per node its nearest candidate, then the next that no kept one is ``slack`` times closer to."""
        candidates = np.sort(candidates, axis=1)
        open_ = candidates != nodes[:, None]
        open_[:, 1:] &= candidates[:, 1:] != candidates[:, :-1]
        vectors = self.points[candidates]
        far = np.where(open_, self._far(self.points[nodes], vectors), np.inf)
        kept = np.repeat(nodes[:, None], self.edges.shape[1], axis=1).astype(np.int32)
        rows = np.arange(len(nodes))
        for k in range(kept.shape[1]):
            best = far.argmin(1)
            live = np.isfinite(far[rows, best])
            if not live.any():
                break
            kept[live, k] = candidates[rows, best][live]
            between = self._far(vectors[rows, best], vectors)
            far[(slack**2 * between <= far) & live[:, None]] = np.inf
            far[rows, best] = np.inf
        return kept

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, similarities) of the best ``beam`` nodes that each query's greedy search meets."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        beam = min(beam, len(self.points))
        nodes = np.full((n, beam), self.entry, np.int32)
        near = np.full((n, beam), -np.inf, np.float32)
        near[:, 0] = queries @ self.points[self.entry]
        done = np.zeros((n, beam), bool)
        seen = np.zeros((n, len(self.points)), bool)
        seen[:, self.entry] = True
        width = min(WIDTH, beam)
        while True:
            waiting = np.where(done, -np.inf, near)
            chosen = np.argpartition(-waiting, width - 1, axis=1)[:, :width]
            live = np.isfinite(waiting[rows, chosen])
            if not live.any():
                return nodes, near
            done[rows, chosen] = True
            reached = self.edges[np.where(live, nodes[rows, chosen], self.entry)].reshape(n, -1)
            reached = np.sort(reached, axis=1)
            fresh = ~seen[rows, reached]
            fresh[:, 1:] &= reached[:, 1:] != reached[:, :-1]
            seen[rows, reached] = True
            found = np.where(fresh, np.einsum("id,ijd->ij", queries, self.points[reached]), -np.inf)
            nodes, near = np.concatenate([nodes, reached], axis=1), np.concatenate([near, found], axis=1)
            done = np.concatenate([done, ~fresh], axis=1)
            best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            nodes, near, done = nodes[rows, best], near[rows, best], done[rows, best]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, scores) of the ``k`` best found, best first; scores in double precision."""
        nodes, near = self.search(_directions(queries).astype(np.float32), max(SEARCH_BEAM, 2 * k))
        score = np.where(np.isfinite(near), np.einsum("id,ijd->ij", queries, self.exact[nodes]), -np.inf)
        best = np.argsort(-score, axis=1, kind="stable")[:, :k]
        rows = np.arange(len(queries))[:, None]
        return nodes[rows, best], score[rows, best]


def _usable(vector: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ListArray) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _search_shards(k: int):
    """Task body: rows of a shard come vectors first, then queries; one graph is held at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, graph, held, ids = None, None, [], []
        for batch in batches:
            keys = np.asarray(batch.column(0)) * 2 + np.asarray(batch.column(1))
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            for lo, hi in zip(cuts, cuts[1:]):
                part = batch.slice(lo, hi - lo)
                if keys[lo] // 2 != shard:
                    shard, graph, held, ids = keys[lo] // 2, None, [], []
                if keys[lo] % 2 == 0:
                    held.append(_matrix(part.column(3)))
                    ids += part.column(4).to_pylist()
                    continue
                if not held:
                    continue
                graph = graph or Graph(np.concatenate(held))
                for at in range(0, part.num_rows, _BATCH):
                    asked = part.slice(at, _BATCH)
                    nodes, scores = graph.nearest(_matrix(asked.column(3)), k)
                    row, column = np.nonzero(np.isfinite(scores))
                    found = [ids[node] for node in nodes[row, column]]
                    columns = [asked.column(2).take(pa.array(row)), pa.array(scores[row, column]), pa.array(found, pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["query_id", "score", "ids"])

    return run


@dataclass
class Routes:
    """The shards of all vectors of one length: by closest centre, those of a crowded one in several parts."""

    centres: np.ndarray
    first: np.ndarray
    parts: np.ndarray

    def closest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        near = _directions(vectors) @ self.centres.T
        count = min(count, len(self.centres))
        return np.argpartition(-near, count - 1, axis=1)[:, :count]


def _centres(sample: np.ndarray, count: int) -> np.ndarray:
    """Directions that the sample gathers around."""
    points = _directions(sample)
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(5 if len(centres) > 1 else 0):
        home = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(points, 1 + len(points) // 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, home, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _routes(nodes: DataFrame, sizes: dict[int, int], shard_rows: int) -> dict[int, Routes]:
    """Shards of about ``shard_rows`` vectors, for each length of vector."""
    routes, start = {}, 0
    for size, rows in sorted(sizes.items()):
        own = nodes.where(F.size("vector") == size).select("vector")
        wanted, most = -(-rows // shard_rows), max(1, min(SAMPLE_ROWS, SAMPLE_BYTES // (8 * size)))
        if wanted > 1:
            sample = np.array([r.vector for r in own.orderBy(F.xxhash64("vector")).limit(min(most, 64 * wanted)).collect()])
        else:
            sample = np.ones((1, size))
        found = Routes(_centres(sample, min(wanted, max(1, most // 16))), np.zeros(1, int), np.ones(1, int))
        held = np.zeros(len(found.centres), int)
        if wanted > 1:

            def count(batches: Iterator[pa.RecordBatch], found: Routes = found) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    if batch.num_rows:
                        yield pa.RecordBatch.from_arrays([pa.array(found.closest(_matrix(batch.column(0)), 1)[:, 0])], ["centre"])

            for r in own.mapInArrow(count, "centre long").groupBy("centre").agg(F.count(F.lit(1)).alias("n")).collect():
                held[r.centre] = r.n
        found.parts = np.maximum(1, -(-held // shard_rows))
        found.first = start + np.cumsum(found.parts) - found.parts
        start = int(found.first[-1] + found.parts[-1])
        routes[size] = found
    return routes


def _deal(routes: dict[int, Routes]):
    """Task body: vectors go to one shard, queries to all shards of the closest directions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(2)
            size, is_query = np.diff(np.asarray(vectors.offsets)), np.asarray(batch.column(0))
            for length in np.unique(size).tolist():
                for asks in (0, 1):
                    at = np.flatnonzero((size == length) & (is_query == asks))
                    if not len(at) or length not in routes:
                        continue
                    r, part = routes[length], batch.take(pa.array(at))
                    centre = r.closest(_matrix(part.column(2)), PROBES if asks else 1)
                    if asks:
                        shards = [np.concatenate([np.arange(r.first[c], r.first[c] + r.parts[c]) for c in row]) for row in centre]
                        part = part.take(pa.array(np.repeat(np.arange(len(at)), [len(x) for x in shards])))
                        shard = np.concatenate(shards)
                    else:
                        shard = r.first[centre[:, 0]] + np.asarray(part.column(4)) % r.parts[centre[:, 0]]
                    yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *part.columns[:4]], ["shard", "is_query", "id", "vector", "ids"])

    return run


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``queries`` holds, its ``k`` nearest others."""
    rows = vectors.where(_usable(vector) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks")
    )
    copies = Window.partitionBy("vector").orderBy("id")
    nodes = (
        rows.select("id", "vector")
        .withColumn("copy", F.row_number().over(copies))
        .where(F.col("copy") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .checkpoint()
    )
    sizes = {r["size"]: r["n"] for r in nodes.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    routes = _routes(nodes, sizes, shard_rows)
    none = F.lit(None)
    indexed = nodes.select(F.lit(0).alias("is_query"), none.cast("long").alias("id"), "vector", "ids", F.xxhash64("vector").alias("lot"))
    asked = rows.where("asks").select(F.lit(1).alias("is_query"), "id", "vector", none.cast("array<long>").alias("ids"), none.cast("long").alias("lot"))
    dealt = indexed.unionAll(asked).mapInArrow(_deal(routes), "shard int, is_query int, id long, vector array<double>, ids array<long>")
    total = max(int(r.first[-1] + r.parts[-1]) for r in routes.values())
    streams = dealt.repartitionById(total, F.col("shard")).sortWithinPartitions("shard", "is_query")
    found = streams.mapInArrow(_search_shards(k + 1), "query_id long, score double, ids array<long>")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.select("query_id", "score", F.explode("ids").alias("vec_id"))
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
