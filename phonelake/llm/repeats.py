"""Removal of long passages that an earlier document already holds.

A window is ``WINDOW`` consecutive words; words covered by a window that also stands in a document
with a smaller key go. Windows are judged on the input, never on what is left.

Equal windows share their anchor, the least hash among their short word runs, so documents only need
comparing where they share anchors. Consecutive windows with one anchor form a stretch. A stretch
that repeats another one whole is settled by its hash. The other stretches of an anchor are the
reference shard for each other: a suffix automaton grows over them in document order, and each
document streams past it for matching statistics, marking every match of at least a window. Anchors
with too many different stretches for one automaton compare the hashes of all their windows.

Null and empty texts have no words. Equal keys count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.llm.words import Words, gram_hashes, prefix_hashes, range_hashes, word_slices

WINDOW, GRAM = 50, 8
#: Different stretches of one anchor that a single automaton takes.
SHARD_STRETCHES = 2000


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` consecutive values."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def stretches(w: Words) -> tuple[np.ndarray, ...]:
    """(row, anchor, first window, windows, hash of all words) of every stretch."""
    anchors = _least(gram_hashes(w.hashes, GRAM), WINDOW - GRAM + 1) if len(w.hashes) >= WINDOW else np.zeros(0, np.uint64)
    at = np.arange(len(anchors))
    row = np.searchsorted(w.bounds, at, "right") - 1
    whole = at + WINDOW <= w.bounds[row + 1]
    at, row, anchors = at[whole], row[whole], anchors[whole]
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(at))
    begin = at[first]
    content = range_hashes(prefix_hashes(w.hashes), begin, begin + count + WINDOW - 1)
    return row[first], anchors[first], begin - w.bounds[row[first]], count, content


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, moves: dict[int, int], length: int, link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _clone(self, state: int, word: int, target: int) -> int:
        """Split ``target`` so that the way from ``state`` has a state of its own length."""
        copy = self._state(dict(self.next[target]), self.length[state] + 1, self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                exact = self.length[target] == self.length[last] + 1
                last = target if exact else self._clone(last, word, target)
                continue
            state, last = last, self._state({}, self.length[last] + 1, 0)
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = last
                state = self.link[state]
            if state >= 0:
                target = self.next[state][word]
                exact = self.length[target] == self.length[state] + 1
                self.link[last] = target if exact else self._clone(state, word, target)

    def matches(self, words: list[int], least: int) -> list[tuple[int, int]]:
        """Maximal ranges of ``words`` covered by matches of at least ``least`` words."""
        state, size, found = 0, 0, []
        for at, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            if size >= least:
                if found and found[-1][1] >= at - size:
                    found[-1][1] = at
                else:
                    found.append([at - size, at])
        return [tuple(x) for x in found]


def _repeats_in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (anchor, key, first, words) sorted by anchor and key: ranges an earlier key holds."""
    anchor = key = automaton = None
    waiting: list[list[int]] = []
    for batch in batches:
        found = []
        for a, k, first, words in zip(*(c.to_pylist() for c in batch.columns)):
            if a != anchor:
                anchor, key, automaton, waiting = a, k, None, []
            elif k != key:
                automaton = automaton or SuffixAutomaton()
                for held in waiting:
                    automaton.add(held)
                key, waiting = k, []
            if automaton:
                found += [(k, first + lo, first + hi) for lo, hi in automaton.matches(words, WINDOW)]
            waiting.append(words)
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "first", "last"])


def _row_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in word_slices(batch.column(1), lower=False):
            row, anchor, first, count, content = stretches(w)
            columns = [anchor.view(np.int64), content.view(np.int64), first, count]
            keys = batch.column(0).take(pa.array(w.first + row))
            yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns)], ["key", "anchor", "content", "first", "windows"])


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the listed stretches of every text."""
    for batch in batches:
        for w in word_slices(batch.column(1), lower=False):
            out = []
            keys, lists = (batch.column(c).slice(w.first, w.last - w.first).to_pylist() for c in (0, 2))
            for key, start, listed in zip(keys, w.bounds, lists):
                for x in listed:
                    begin = start + x["first"]
                    out.append((x["anchor"], key, x["first"], w.hashes[begin : begin + x["windows"] + WINDOW - 1].view(np.int64), x["many"]))
            columns = list(zip(*out)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.bool_()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "key", "first", "words", "many"])


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of every stretch by its hash."""
    for batch in batches:
        for key, first, words in zip(*(c.to_pylist() for c in batch.columns)):
            hashes = gram_hashes(np.array(words, np.int64).view(np.uint64), WINDOW).view(np.int64)
            at = np.arange(first, first + len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(at), key)), pa.array(at)], ["window", "key", "first"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(key, first, last): word ranges of documents (key, text) that earlier documents hold."""
    found = docs.mapInArrow(_row_stretches, "key long, anchor long, content long, first long, windows long").checkpoint()
    anchors = (
        found.groupBy("anchor")
        .agg(F.min("key").alias("least"), F.max("key").alias("most"), (F.min("content") != F.max("content")).alias("differ"))
        .where("least < most")
        .select("anchor", "differ")
    )
    shared = found.join(anchors, "anchor").checkpoint()
    firsts = shared.groupBy("anchor", "content").agg(F.min("key").alias("first_key"))
    judged = shared.join(firsts, ["anchor", "content"]).checkpoint()
    last = F.col("first") + F.col("windows") + (WINDOW - 1)
    whole = judged.where("key > first_key").select("key", "first", last.alias("last"))

    open_ = judged.where("differ AND key = first_key").select("key", "anchor", "first", "windows")
    many = open_.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > SHARD_STRETCHES).select("anchor", F.lit(True).alias("many"))
    listed = (
        open_.join(many, "anchor", "left")
        .groupBy("key")
        .agg(F.collect_list(F.struct("anchor", "first", "windows", F.coalesce("many", F.lit(False)).alias("many"))).alias("listed"))
    )
    worded = docs.join(listed, "key").mapInArrow(_with_words, "anchor long, key long, first long, words array<long>, many boolean").checkpoint()
    shards = worded.where("NOT many").select("anchor", "key", "first", "words").repartition("anchor").sortWithinPartitions("anchor", "key", "first")
    partly = shards.mapInArrow(_repeats_in_shards, "key long, first long, last long")

    windows = worded.where("many").select("key", "first", "words").mapInArrow(_window_hashes, "window long, key long, first long")
    earliest = windows.groupBy("window").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    single = windows.join(earliest, "window").where("key > least").select("key", "first", (F.col("first") + WINDOW).alias("last"))
    return whole.unionAll(partly).unionAll(single)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its key, ``n_words``, ``n_removed`` and ``kept``: the other words, space-joined."""
    docs = docs.select(F.col(key).cast("long").alias("key"), text)
    ranges = repeated_ranges(docs).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for value, cut in zip(batch.column(1), batch.column(2)):
                words = (value.as_py() or "").encode().split()
                change = np.zeros(len(words) + 1, np.int64)
                if cut.is_valid:
                    first, last = (np.asarray(cut.values.field(k)) for k in range(2))
                    np.add.at(change, first, 1)
                    np.add.at(change, last, -1)
                gone = change.cumsum()[:-1] > 0
                counts.append(len(words))
                removed.append(int(gone.sum()))
                kept.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g) if removed[-1] else b" ".join(words))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_words", "n_removed", "kept"])

    kinds = [T.LongType(), T.LongType(), T.LongType(), T.StringType()]
    schema = T.StructType([T.StructField(n, k) for n, k in zip((key, "n_words", "n_removed", "kept"), kinds)])
    return docs.join(ranges, "key", "left").mapInArrow(keep, schema)
