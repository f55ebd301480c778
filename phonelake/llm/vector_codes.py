"""Short codes for embedding vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled to integers, so sums and distances are exact and a codebook does not depend
on how the rows were split over tasks. The nearest entry is found through a geometric near-neighbour
access tree (GNAT) over the entries of each part: every node keeps, for each pair of a split point and
a subtree, the range of distances between them, and a query's distances to the split points rule
out whole subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.session import new_folder

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
#: Scaled components are held within this distance of zero, so that no sum of squares overflows.
LIMIT = 1 << 25
#: Split points of a tree node.
DEGREE = 6
#: Rounding allowance for distances in floating point, far above their true error.
SLACK = 1e-12
_ROWS = 1 << 14


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every other, as exact integers."""
    out = np.zeros((len(points), len(others)), np.int64)
    for a, b in zip(points.T, others.T):
        out += (a[:, None] - b[None, :]) ** 2
    return out


class EntryTree:
    """A GNAT over numbered integer points."""

    def __init__(self, points: np.ndarray, ids: np.ndarray | None = None):
        ids = np.arange(len(points)) if ids is None else ids
        picked = [0]
        near = _squares(points[ids], points[ids[:1]])[:, 0]
        while len(picked) < min(DEGREE, len(ids)):
            near[picked] = -1
            picked.append(int(near.argmax()))
            near = np.minimum(near, _squares(points[ids], points[ids[picked[-1:]]])[:, 0])
        self.ids = ids[picked]
        self.splits = points[self.ids]
        rest = np.delete(ids, picked)
        self.subtrees: list[tuple[EntryTree, np.ndarray, np.ndarray]] = []
        if len(rest):
            squares = _squares(self.splits, points[rest])
            nearest = squares.argmin(0)
            for split in np.unique(nearest):
                reach = np.sqrt(squares[:, nearest == split].astype(np.float64))
                self.subtrees.append((EntryTree(points, rest[nearest == split]), reach.min(1), reach.max(1)))

    def search(self, queries: np.ndarray, rows: np.ndarray, best: np.ndarray, square: np.ndarray) -> None:
        """Improve ``best`` and ``square`` of ``rows``: the nearest point, of equally near ones the lowest.

        A subtree is left out only where its distances to some split point prove every point in
        it farther than the best so far. Equal distances never do, so ties are settled between integers.
        """
        squares = _squares(queries[rows], self.splits)
        for column, entry in zip(squares.T, self.ids):
            better = (column < square[rows]) | ((column == square[rows]) & (entry < best[rows]))
            best[rows[better]], square[rows[better]] = entry, column[better]
        far = np.sqrt(squares.astype(np.float64)) if self.subtrees else None
        for subtree, low, high in self.subtrees:
            reach = np.sqrt(square[rows].astype(np.float64))[:, None]
            slack = SLACK * (far + reach + high)
            open_ = ((far - reach <= high + slack) & (far + reach >= low - slack)).all(1)
            if open_.any():
                subtree.search(queries, rows[open_], best, square)


@dataclass
class Codebooks:
    """Integer entries by part, entry and position."""

    entries: np.ndarray

    def __post_init__(self) -> None:
        self.trees = [EntryTree(part) for part in self.entries]

    @property
    def width(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes, squares) by vector and part."""
        codes = np.empty((len(vectors), len(self.trees)), np.int64)
        squares = np.empty_like(codes)
        for part, (tree, cells) in enumerate(zip(self.trees, np.split(vectors, len(self.trees), axis=1))):
            best, square = np.full(len(vectors), len(tree.ids)), np.full(len(vectors), np.iinfo(np.int64).max)
            tree.search(cells, np.arange(len(vectors)), best, square)
            codes[:, part], squares[:, part] = best, square
        return codes, squares

    def sha256(self) -> str:
        """Digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def integer_vectors(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``floor(SCALE * x)``; short ones end in zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    values = np.floor(np.asarray(column.flatten(), np.float64) * SCALE)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.clip(values, -LIMIT, LIMIT)
    return out


def complete_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector).isNotNull() & finite)


def fit_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> Codebooks | None:
    """Codebooks of complete vectors; None when there are no vectors.

    The entries start as the parts of the vectors with the smallest keys (equal keys: the smaller vector).
    In each round every part goes to its nearest entry, and entries move to the rounded-down mean of their
    parts. Tasks send sums per entry, so what reaches the driver has the size of the codebooks.
    """
    longest = vectors.agg(F.max(F.size(vector))).first()[0]
    if longest is None:
        return None
    width = max(1, -(-longest // PARTS)) * PARTS
    first = vectors.select(F.col(vector).cast("array<double>").alias("v"), F.col(key).alias("k")).orderBy(F.asc_nulls_last("k"), "v").limit(ENTRIES)
    start = integer_vectors(pa.array([r.v for r in first.select("v").collect()], pa.list_(pa.float64())), width)
    books = Codebooks(start.reshape(len(start), PARTS, -1).swapaxes(0, 1).copy())
    for _ in range(ROUNDS):
        books = Codebooks(_moved(vectors.select(vector), books))
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    parts, entries, size = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per entry the sum of each component, then the number of parts."""
        total = np.zeros((size + 1, parts * entries), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = integer_vectors(batch.column(0).slice(at, _ROWS), books.width)
                cells = (books.assign(rows)[0] + np.arange(parts) * entries).ravel()
                for position in range(size):
                    total[position] += np.bincount(cells, rows[:, position::size].ravel(), parts * entries).astype(np.int64)
                total[size] += np.bincount(cells, minlength=parts * entries)
        cell, position = np.nonzero((total[size] > 0)[:, None] & np.ones(size + 1, bool))
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(position), pa.array(total[position, cell])], ["cell", "position", "total"])

    sums = vectors.mapInArrow(add_up, "cell long, position long, total long").groupBy("cell", "position")
    found = {(r.cell, r.position): int(r.total) for r in sums.agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()}
    moved = books.entries.reshape(parts * entries, size).copy()
    for (cell, position), total in found.items():
        if position < size:
            moved[cell, position] = total // found[cell, size]
    return moved.reshape(books.entries.shape)


def with_codes(vectors: DataFrame, books: Codebooks, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``code``, two hex digits a part, and ``error``, the squared distance to the entries.

    Columns of these names are replaced.
    """
    vectors = vectors.drop("code", "error")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                column = rows.column(rows.schema.get_field_index(vector))
                codes, squares = books.assign(integer_vectors(column, books.width))
                text = codes.astype(np.uint8).tobytes().hex()
                step = 2 * codes.shape[1]
                digits = pa.array([text[k : k + step] for k in range(0, len(text), step)], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, digits, pa.array(squares.sum(1))], [*rows.schema.names, "code", "error"])

    added = [T.StructField("code", T.StringType()), T.StructField("error", T.LongType())]
    return vectors.mapInArrow(encode, T.StructType([*vectors.schema.fields, *added]))


def with_group_sum(rows: DataFrame, group: str, value: str, column: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over all rows of the same ``group`` (nulls are one group).

    A sum too large for a 64-bit integer is null.

    Groups of over a thousandth of the rows, of which there are under a thousand, have their sums
    sent to the rows. Only rows of smaller groups are shuffled by group, so no task receives a large one.
    """
    sums = rows.groupBy(F.col(group).alias("__group")).agg(F.try_sum(value).alias(column), F.count(F.lit(1)).alias("__rows")).checkpoint()
    count = sums.agg(F.sum("__rows")).first()[0] or 0
    large = F.broadcast(sums.where(F.col("__rows") * 1000 > count).drop("__rows"))
    small = sums.where(F.col("__rows") * 1000 <= count).drop("__rows")
    same = F.col(group).eqNullSafe(F.col("__group"))
    return rows.join(large, same).unionByName(rows.join(large, same, "left_anti").join(small, same)).drop("__group")


def coded_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, code, error, label_error, codebooks_sha256) of every complete vector.

    ``label_error`` adds up the errors of all vectors with the same label. Vectors that are null or hold
    nulls, NaN or infinities are left out. Vectors of unequal length are compared as if the short
    ones ended in zeros. Repeated rows each get a row; no complete vectors give no rows.
    """
    vectors = complete_vectors(vectors.select(key, vector, label), vector)
    books = fit_codebooks(vectors, key, vector)
    if books is None:
        kind = vectors.schema[key].dataType.simpleString()
        return vectors.sparkSession.createDataFrame([], f"`{key}` {kind}, code string, error long, label_error long, codebooks_sha256 string")
    path = new_folder(vectors.sparkSession, "vector-codes")
    coded = with_codes(vectors, books, vector).select(key, label, "code", "error")
    coded.write.parquet(path)
    summed = with_group_sum(vectors.sparkSession.read.parquet(path), label, "error", "label_error")
    return summed.select(key, "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))
