"""Language model scores from a hierarchical Pitman-Yor process.

Every word is the context of the next: each has a restaurant whose customers are the words seen after
it, and all restaurants share one parent, where every new table sends one customer. Seating is
sampled by Gibbs: each sweep draws every number of tables anew, however many customers sit there, and
predictive probabilities are averaged over the sweeps.

All pairs of neighbouring words count, so the model grows with the corpus. Tokens are packed and
dealt by pair into buckets of bounded size, which tasks seat on their own; only sums of tables per word
pass between them. Pairs of the most frequent words could fill a bucket by themselves, so they are
counted where they are read instead, and seated on Spark's driver in a table of fixed size.

Words seen once, and beyond ``SENT_WORDS`` different words the rarest ones, are one dish and one
context; under that dish a restaurant over the whole vocabulary decides the word, unseen words included.

Words are lower-cased (A-Z), and each text ends with one end token. Null and empty texts hold
just that token. Without training texts every token counts as unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.llm.words import word_slices
from phonelake.session import new_folder

#: Contexts and dishes whose pairs are counted where they are read.
HOT = 512, 2048
#: Tokens of a bucket, on average.
BUCKET_TOKENS = 2_000_000
#: Most words whose counts are sent to every task.
SENT_WORDS = 1 << 19
DISCOUNT, STRENGTH = 0.7, 1.0
SETTLING, BURN_IN, SAMPLES = 5, 4, 4
#: Most customers of a cell whose tables are drawn from exact weights.
FEW = 64
_END = np.uint64(0x5851F42D4C957F2D)


def tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, token hashes, token count per row) a bounded slice at a time."""
    for w in word_slices(texts):
        yield w.first, np.insert(w.hashes, w.bounds[1:], _END), np.diff(w.bounds) + 1


@lru_cache(maxsize=1)
def _seatings() -> np.ndarray:
    """``[c, t]``: log weight of all ways to seat ``c`` customers at ``t`` tables, for small ``c``."""
    out = np.full((FEW + 1, FEW + 1), -np.inf)
    out[1, 1] = 0
    for c in range(1, FEW):
        t = np.arange(1, c + 1)
        out[c + 1, 1 : c + 1] = out[c, t] + np.log(c - DISCOUNT * t)
        out[c + 1, 1 : c + 2] = np.logaddexp(out[c + 1, 1 : c + 2], out[c, : c + 1])
    return out


def table_moments(counts: np.ndarray, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean number of tables beyond the first in large cells, and by what share its variance is below the mean.

    Tables of each size are taken as Poisson with rates that give the cell's customers on average.
    """
    odds = np.zeros(len(counts))  # Newton's method for log(x / (1 - x)), where pull * x * (1 - x)**(DISCOUNT - 1) = counts
    for _ in range(12):
        x, rest = -np.logaddexp(0, -odds), -np.logaddexp(0, odds)
        odds -= (np.log(pull) + x + (DISCOUNT - 1) * rest - np.log(counts)) / (1 - DISCOUNT * np.exp(x))
    rest = np.exp(-np.logaddexp(0, odds))
    mean = pull * -np.expm1(DISCOUNT * np.log(rest)) / DISCOUNT
    return mean, np.clip(counts * rest / (1 - DISCOUNT * (1 - rest)) / mean, 1e-9, 1)


def draw_tables(counts: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Number of tables of every cell, drawn anew: ``t`` has the weight of its seatings times ``pull**t``.

    Up to ``FEW`` customers the draw is exact. Beyond, the number is close to one plus a binomial one
    with the moments of :func:`table_moments`.
    """
    tables = np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    ends = np.searchsorted(counts[order], np.arange(1, FEW + 1), "right")
    for c in range(2, FEW + 1):
        for lo in range(ends[c - 2], ends[c - 1], 1 << 16):
            cells = order[lo : min(lo + (1 << 16), ends[c - 1])]
            weights = _seatings()[c, 1 : c + 1] + np.log(pull[cells, None]) * np.arange(1, c + 1)
            sums = np.cumsum(np.exp(weights - weights.max(1, keepdims=True)), axis=1)
            tables[cells] += (sums < rng.random((len(cells), 1)) * sums[:, -1:]).sum(1)

    many = order[ends[-1] :]
    mean, share = table_moments(counts[many], pull[many])
    tries = np.maximum(np.rint(mean / share), 1)
    tables[many] += rng.binomial(tries.astype(np.int64), np.minimum(mean / tries, 1))
    return np.minimum(tables, counts)


def _moments(counts: np.ndarray, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of every cell's number of tables."""
    mean, share = table_moments(counts, pull)
    free = 1 + mean < counts
    return np.where(free, 1 + mean, counts), np.where(free, mean * (1 - share), 0)


class Seating:
    """Tables of all context restaurants; cells are (context, dish) pairs with customers.

    The parent's customers are the tables below it. It has no discount, so its own seating does not
    matter and its probabilities given those customers follow a Dirichlet distribution. ``buckets``
    seats the cells that are not held here.
    """

    def __init__(
        self, contexts: np.ndarray, dishes: np.ndarray, counts: np.ndarray, shape: tuple[int, int], buckets: "Buckets | None" = None, seed: int = 0
    ):
        self.context, self.dish, self.counts, self.shape, self.buckets = contexts, dishes, counts, shape, buckets
        self.customers = np.bincount(contexts, counts, shape[0]) + (buckets.customers if buckets else 0)
        self.rng = np.random.default_rng(seed)
        self.seat(np.ones(len(counts), np.int64), buckets and buckets.cells)
        self.settle()

    def seat(self, tables: np.ndarray, others: tuple[np.ndarray, np.ndarray] | None) -> None:
        self.tables = tables
        self.opened, self.sent = np.bincount(self.context, tables, self.shape[0]), np.bincount(self.dish, tables, self.shape[1])
        if others:
            self.opened, self.sent = self.opened + others[0], self.sent + others[1]

    def parent(self) -> np.ndarray:
        return (self.sent + STRENGTH / self.shape[1]) / (self.sent.sum() + STRENGTH)

    def settle(self) -> None:
        """Move to the likely number of tables, from which sampling starts.

        Sweeps alone would take long to get there in restaurants of very many customers. The growth
        of each restaurant is found by Newton's method: it equals the tables that it leads to.
        """
        least = STRENGTH / DISCOUNT
        growth = self.opened + least
        for _ in range(SETTLING):
            parent = self.parent()
            tables, spread = _moments(self.counts, DISCOUNT * growth[self.context] * parent[self.dish])
            others = self.buckets.seated(growth, parent) if self.buckets else None
            self.seat(tables, others)
            spread = np.bincount(self.context, spread, self.shape[0]) + (others[2] if others else 0)
            reached = self.opened + least
            step = np.log(reached / growth) / (1 - np.minimum(spread / reached, 0.9))
            growth = np.clip(growth * np.exp(step), least, self.customers + 2 * least)
        self.tables = np.maximum(np.rint(self.tables), 1).astype(np.int64)

    def sweep(self) -> tuple[np.ndarray, np.ndarray]:
        """Draw the tables of every cell anew; returns what the draw was made from.

        Given the parent's probabilities and one gamma variable a restaurant, which stands for the
        growing chance of new tables there, the cells do not depend on each other.
        """
        parent = self.rng.gamma(self.sent + STRENGTH / self.shape[1])
        parent = np.maximum(parent / parent.sum(), 1e-30).astype(np.float32)
        growth = self.rng.gamma(STRENGTH / DISCOUNT + self.opened).astype(np.float32)
        drawn = draw_tables(self.counts, _pull(growth, parent, self.context, self.dish), self.rng)
        self.seat(drawn, self.buckets.seated(growth, parent, draw=True) if self.buckets else None)
        return growth, parent


def _pull(growth: np.ndarray, parent: np.ndarray, context: np.ndarray, dish: np.ndarray) -> np.ndarray:
    return DISCOUNT * growth[context].astype(np.float64) * parent[dish]


@dataclass
class Samples:
    """What the sampled seatings leave for scoring; one row a sample."""

    draws: list[tuple[np.ndarray, np.ndarray]]
    customers: np.ndarray
    new: np.ndarray  # chance of a new table in every context
    parent: np.ndarray

    def probability(self, context: np.ndarray, dish: np.ndarray, counts: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Predictive probability of the dish in the context, averaged; ``tables`` is a mean too."""
        fresh = sum(a[context].astype(np.float64) * b[dish] for a, b in zip(self.new, self.parent)) / len(self.new)
        return fresh + (counts - DISCOUNT * tables) / (self.customers[context] + STRENGTH)


def sample_seatings(seating: Seating, hot: tuple[int, int]) -> tuple[Samples, np.ndarray]:
    """Gibbs samples of the seating, and the averaged probabilities of the first contexts and dishes."""
    draws, new, parent, tables = [], [], [], np.zeros(len(seating.counts))
    for step in range(BURN_IN + SAMPLES):
        drawn = seating.sweep()
        if step >= BURN_IN:
            draws.append(drawn)
            new.append(((STRENGTH + DISCOUNT * seating.opened) / (seating.customers + STRENGTH)).astype(np.float32))
            parent.append(seating.parent().astype(np.float32))
            tables += seating.tables / SAMPLES
    samples = Samples(draws, seating.customers, np.array(new), np.array(parent))
    held = np.zeros((2, *hot))
    held[:, seating.context, seating.dish] = seating.counts, tables
    context, dish = np.divmod(np.arange(hot[0] * hot[1]), hot[1])
    return samples, samples.probability(context, dish, held[0].ravel(), held[1].ravel()).reshape(hot)


def sample_predictive(contexts: np.ndarray, dishes: np.ndarray, counts: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    """Predictive probabilities averaged over Gibbs samples of the seating."""
    return sample_seatings(Seating(contexts, dishes, counts, shape), shape)[1]


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes, those of equal weight together."""
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    return len(values).to_bytes(8, "little") + (pa.compress(planes.tobytes(), "zstd", asbytes=True) if len(values) else b"")


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    if not n:
        return np.zeros(0, np.int64)
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<i8").ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=0))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data))


def _add_blocks(rows: DataFrame) -> dict[int, np.ndarray]:
    """Sum the packed ``sums`` of each ``block``."""

    def add(group: pa.Table) -> pa.Table:
        total = 0
        for data in group["sums"]:
            total = total + unpack(data.as_py())
        return pa.table({"block": group["block"][:1].cast(pa.int64()), "sums": pa.array([pack(total)], pa.binary())})

    return {r["block"]: unpack(r["sums"]) for r in rows.groupBy("block").applyInArrow(add, "block long, sums binary").collect()}


class Buckets:
    """Cells seated by tasks. Bucket ``i * side + j`` holds contexts i and dishes j modulo ``side``.

    A word thus meets only ``side`` buckets, which keeps small what tasks have to tell each other.
    """

    SCALE = 256  # sums are sent as whole numbers of this fraction

    def __init__(self, rows: DataFrame, side: int, words: int):
        self.rows, self.side, self.words, self.sweeps = rows, side, words, 0

        def count(bucket: int, context: np.ndarray, dish: np.ndarray, counts: np.ndarray) -> tuple:
            return context, dish, np.ones(len(counts)), counts

        def once(bucket: int, context: np.ndarray, dish: np.ndarray, counts: np.ndarray) -> tuple:
            one = counts == 1
            return context, dish, one.astype(np.float64), one

        opened, sent, self.customers = self._sums("cells", "counts", count)
        self.cells = opened, sent
        self.single = self._sums("cells", "counts", once)[:2]

    def _sums(self, cells: str, counts: str, work: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums of what ``work`` gives per cell: by context, by dish, and of its second value by context."""
        side, words, scale = self.side, self.words, self.SCALE

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bucket, c, n in zip(*(column.to_pylist() for column in batch.columns)):
                    context, dish, first, second = work(bucket, *np.divmod(_unpack_sorted(c), words), unpack(n))
                    i, j = divmod(bucket, side)
                    sums = [np.bincount(at // side, x, -(-words // side)) for at, x in ((context, first), (dish, first), (context, second))]
                    blocks = pa.array([i, side + j, 2 * side + i], pa.int64())
                    yield pa.RecordBatch.from_arrays([blocks, pa.array([pack(np.rint(x * scale)) for x in sums], pa.binary())], ["block", "sums"])

        out = np.zeros((3, words))
        for block, sums in _add_blocks(self.rows.select("bucket", cells, counts).mapInArrow(run, "block long, sums binary")).items():
            kind, at = divmod(block, side)
            own = out[kind, at::side]
            own[:] = sums[: len(own)] / scale
        return tuple(out)

    def seated(self, growth: np.ndarray, parent: np.ndarray, draw: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables by context and by dish, and their variance by context: expected ones, or drawn anew."""
        shared = self.rows.sparkSession.sparkContext.broadcast((growth, parent))

        def seat(bucket: int, context: np.ndarray, dish: np.ndarray, counts: np.ndarray) -> tuple:
            if draw:
                return context, dish, _drawn(bucket, context, dish, counts, shared.value), np.zeros(len(counts))
            return context, dish, *_moments(counts, _pull(*shared.value, context, dish))

        opened, sent, spread = self._sums("many", "many_counts", seat)
        shared.unpersist()
        return opened + self.single[0], sent + self.single[1], spread


def _drawn(bucket: int, context: np.ndarray, dish: np.ndarray, counts: np.ndarray, given: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Tables of a bucket's cells; the same again for the same ``given``, so no task has to keep them."""
    seed = [bucket, *given[0][:4].view(np.uint32).tolist()]
    return draw_tables(counts, _pull(*given, context, dish), np.random.default_rng(seed))


@dataclass
class Frequent:
    """Words that are dishes and contexts of their own, numbered from 2 by falling frequency.

    Number 0 is any other word, and 1 the start of a text.
    """

    hashes: np.ndarray  # sorted
    numbers: np.ndarray
    counts: np.ndarray  # by number
    hot: tuple[int, int]
    side: int

    def find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], 0)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): the hash of every token of the texts and how often it occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [h for _, h, _ in tokens(batch.column(0))]
            if hashes:
                words, n = np.unique(np.concatenate(hashes), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _frequent(counts: DataFrame, total: int) -> tuple[Frequent, int]:
    """The words of at least ``2**k`` occurrences, for the least k from 1 that leaves few enough; and 2**k."""
    sizes = {r["k"]: r["words"] for r in counts.groupBy(F.floor(F.log2("n")).alias("k")).agg(F.count(F.lit(1)).alias("words")).collect()}
    least = next(k for k in range(1, 64) if sum(n for at, n in sizes.items() if at >= k) <= SENT_WORDS)
    found = counts.where(F.col("n") >= 2**least).toArrow()
    words, n = np.asarray(found["word"]).view(np.uint64), np.asarray(found["n"])
    falling = np.lexsort((words, -n))
    numbers = np.empty(len(n), np.int64)
    numbers[falling] = np.arange(2, len(n) + 2)
    order = np.argsort(words)
    side = int(np.ceil(np.sqrt(total / BUCKET_TOKENS))) or 1
    return Frequent(words[order], numbers[order], np.concatenate([[0, 0], n[falling]]), HOT, side), 2**least


def _hot_counts(counted: DataFrame, hot: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(contexts, dishes, customers) of the pairs counted where they were read."""
    size = 1024

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(-(-hot[0] * hot[1] // size) * size, np.int64)
        for batch in batches:
            for cells, texts in zip(*batch.columns):
                total += np.bincount(_unpack_sorted(cells.as_py())[unpack(texts.as_py()) & 1 == 0], minlength=len(total))
        blocks = total.reshape(-1, size)
        used = np.flatnonzero(blocks.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([pack(blocks[k]) for k in used], pa.binary())], ["block", "sums"])

    found = _add_blocks(counted.mapInArrow(count, "block long, sums binary"))
    cells = np.concatenate([np.zeros(0, np.int64), *(k * size + np.flatnonzero(found[k]) for k in sorted(found))])
    counts = np.concatenate([np.zeros(0, np.int64), *(found[k][found[k] > 0] for k in sorted(found))])
    return *np.divmod(cells, hot[1]), counts


def _merge(group: pa.Table) -> pa.Table:
    """All tokens of a bucket by cell: distinct cells, their training counts, and the texts of each."""
    cells = np.concatenate([_unpack_sorted(x.as_py()) for x in group["cells"]])
    texts = np.concatenate([unpack(x.as_py()) for x in group["texts"]])
    order = np.argsort(cells, kind="stable")
    cells, texts = cells[order], texts[order]
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    counts = np.add.reduceat(1 - (texts & 1), starts)
    sizes, cells = np.diff(starts, append=len(texts)), cells[starts]
    many, seen = counts > 1, counts > 0
    packed = [
        _pack_sorted(cells[seen]),
        pack(counts[seen]),
        _pack_sorted(cells[many]),
        pack(counts[many]),
        _pack_sorted(cells),
        pack(np.where(seen, counts, 0)),
        pack(sizes),
        pack(texts >> 1),
    ]
    return pa.table([group["bucket"][:1].combine_chunks(), *(pa.array([x], pa.binary()) for x in packed)], names=_MERGED)


_MERGED = ["bucket", "cells", "counts", "many", "many_counts", "every", "every_count", "sizes", "texts"]


def _text_sums(texts: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    rows, at = np.unique(texts, return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.bincount(at, values, len(rows)))], ["row", "part"])


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model of those where ``held_out`` is false.

    Returns the key, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigram) and ``score``, both log10 probabilities.
    """
    spark = docs.sparkSession
    docs = docs.select(key, text, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = word_counts(docs.where(~F.col("held_out")), text).checkpoint()
    whole = counts.agg(F.sum("n"), F.count(F.lit(1)), F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))).first()
    total, distinct, once, twice = (x or 0 for x in whole)
    sent, least = _frequent(counts, total)
    frequent, words, hot, side = spark.sparkContext.broadcast(sent), len(sent.counts), sent.hot, sent.side
    scale = total + distinct + 1

    more_columns = "held_out boolean, row long, n_tokens long, n_known long, base_score double, words array<long>, cells binary, texts binary"
    own_key = T.StructField(key, docs.schema[key].dataType)
    schema = T.StructType([T.StructField("bucket", T.LongType()), own_key, *T.StructType.fromDDL(more_columns)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row a text (bucket -1), and its tokens packed by bucket; bucket -2 has the hot pairs."""
        f = frequent.value
        logs, long = np.log10((f.counts + 1) / scale), pa.int64()
        for batch in batches:
            kinds = dict(zip(schema.names, (long, batch.schema.field(0).type, pa.bool_(), long, long, long, pa.float64(), pa.list_(long), pa.binary(), pa.binary())))

            def rows(size: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(size, kind)) for name, kind in kinds.items()], list(kinds))

            marks = 2 * np.asarray(batch.column(3)) + np.asarray(batch.column(2).cast(pa.int8()))
            for first, hashes, sizes in tokens(batch.column(1)):
                dish, starts = f.find(hashes), np.cumsum(sizes) - sizes
                open_ = dish == 0
                unknown = np.add.reduceat(open_.astype(np.int64), starts)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(unknown)]), pa.int32()), pa.array(hashes[open_].view(np.int64)))
                part = batch.slice(first, len(sizes))
                found = {
                    "bucket": pa.array(np.full(len(sizes), -1)),
                    key: part.column(0),
                    "held_out": part.column(2),
                    "row": part.column(3),
                    "n_tokens": pa.array(sizes),
                    "n_known": pa.array(sizes - unknown),
                    "base_score": pa.array(np.add.reduceat(np.where(open_, 0, logs[dish]), starts)),
                    "words": lists,
                }
                yield rows(len(sizes), found)
                context = np.concatenate([[1], dish[:-1]])
                context[starts] = 1
                text_of = np.repeat(marks[first : first + len(sizes)], sizes)
                counted = (context < hot[0]) & (dish < hot[1])
                bucket = np.where(counted, -2, context % side * side + dish % side)
                cell = np.where(counted, context * hot[1] + dish, context * words + dish)
                order = np.lexsort((cell, bucket))
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-9))
                runs = np.split(order, cuts[1:])
                packed = {
                    "bucket": pa.array(bucket[order[cuts]]),
                    "cells": pa.array([_pack_sorted(cell[x]) for x in runs], pa.binary()),
                    "texts": pa.array([pack(text_of[x]) for x in runs], pa.binary()),
                }
                yield rows(len(runs), packed)

    path = new_folder(spark, "word-pairs")
    docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(deal, schema).write.parquet(f"{path}/dealt")
    dealt = spark.read.schema(schema).parquet(f"{path}/dealt")
    packed = dealt.where("bucket >= 0").select("bucket", "cells", "texts")
    merged = T.StructType.fromDDL("bucket long, " + ", ".join(f"{c} binary" for c in _MERGED[1:]))
    packed.groupBy("bucket").applyInArrow(_merge, merged).write.parquet(f"{path}/merged")
    buckets = spark.read.schema(merged).parquet(f"{path}/merged")
    counted = dealt.where("bucket = -2").select("cells", "texts")

    seating = Seating(*_hot_counts(counted, hot), (words, words), Buckets(buckets, side, words))
    samples, table = sample_seatings(seating, (min(words, hot[0]), min(words, hot[1])))
    model, logs = spark.sparkContext.broadcast(samples), spark.sparkContext.broadcast(np.log10(table))

    def score_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cells, texts in zip(*batch.columns):
                yield _text_sums(unpack(texts.as_py()) >> 1, logs.value[np.divmod(_unpack_sorted(cells.as_py()), hot[1])])

    def score_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, *packed in zip(*batch.columns):
                cells, n, sizes, texts = (x.as_py() for x in packed)
                context, dish = np.divmod(_unpack_sorted(cells), words)
                n = unpack(n)
                many, tables = n > 1, np.minimum(n, 1).astype(np.float64)
                given = bucket.as_py(), context[many], dish[many], n[many]
                tables[many] = sum(_drawn(*given, draw) for draw in model.value.draws) / SAMPLES
                value = np.log10(model.value.probability(context, dish, n, tables))
                yield _text_sums(unpack(texts), np.repeat(value, unpack(sizes)))

    parts = buckets.select("bucket", "every", "every_count", "sizes", "texts").mapInArrow(score_bucket, "row long, part double")
    parts = parts.unionAll(counted.mapInArrow(score_hot, "row long, part double")).groupBy("row").agg(F.sum("part").alias("score"))

    # Words without a dish: one table each, as every new word is a dish of its own.
    discount = (once + 1) / (once + 2 * twice + 2)
    rare_total = total - int(sent.counts.sum()) + STRENGTH
    unseen = (STRENGTH + discount * (distinct - len(sent.hashes))) / rare_total
    texts, n = dealt.where("bucket = -1"), F.coalesce("n", F.lit(0))
    rest = (
        texts.select("row", F.explode("words").alias("word"))
        .groupBy("row", "word")
        .agg(F.count(F.lit(1)).alias("times"))
        .join(counts.where(F.col("n") < least), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.log10((n + 1) / F.lit(float(scale)))).alias("more_base"),
            F.sum(F.col("times") * F.when(n > 0, F.log10((n - discount) / rare_total)).otherwise(float(np.log10(unseen)))).alias("more_score"),
        )
    )
    more = lambda name, extra: (F.col(name) + F.coalesce(extra, F.lit(0))).alias(name)
    return texts.join(parts, "row").join(rest, "row", "left").select(
        key,
        "held_out",
        "n_tokens",
        more("n_known", "more_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        more("base_score", "more_base"),
        more("score", "more_score"),
    )
