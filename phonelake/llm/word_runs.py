"""Stretches of text that repeat a few words over and over, found and collapsed.

A run is a stretch of words with smallest period ``q`` that spans at least two periods and cannot be
extended. Runs are found through a dictionary of basic factors: for every power of two ``L``, each
stretch of ``L`` words has a number, equal stretches of a text the same one. Numbers of double length are
pairs of numbers, so comparing two stretches of any length takes a few array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.llm.words import Words, mix, word_slices

#: Shorter runs are left alone.
MIN_WORDS = 12
RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _numbered(codes: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Number the stretches at positions ``at``: equal codes get the same number below ``size``.

    Every other position has a number of its own. Also returns the positions that share theirs.
    """
    names = np.arange(size, 2 * size)
    _, name, count = np.unique(codes, return_inverse=True, return_counts=True)
    shared = count[name] > 1
    names[at[shared]] = name[shared]
    return names, at[shared]


def basic_factors(codes: np.ndarray, at: np.ndarray, size: int) -> list[np.ndarray]:
    """Numbers of the stretches of 1, 2, 4, ... words that begin at each of ``size`` positions.

    ``codes`` are those of the single words at positions ``at``. The list ends where no stretch recurs.
    """
    levels, step = [], 1
    names, at = _numbered(codes, at, size)
    while len(at):
        levels.append(names)
        at = at[at + step < size]
        at = at[names[at + step] < size]
        names, at = _numbered(names[at] * size + names[at + step], at, size)
        step *= 2
    return levels


def _proposals(names: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, period) pairs at which a run with a period from ``length`` to twice that may lie.

    Occurrences of a stretch that follow one another within half its length form an arithmetic
    progression, whose difference is the period of the stretch. A longer period leads from one
    progression to another: to the first member of a later one, or from the last of an earlier one.
    Progressions lie over half a length apart, so three steps cover twice the length.
    """
    size = len(names)
    at = np.flatnonzero(names < size)
    at = at[np.argsort(names[at], kind="stable")]
    name = names[at]
    opens = np.ones(len(at) + 1, bool)
    opens[1:-1] = (name[1:] != name[:-1]) | (2 * np.diff(at) > length)
    heads = np.flatnonzero(opens)  # ends with the number of occurrences
    group = np.cumsum(opens[:-1]) - 1
    found = []
    for step in (1, 2, 3):
        k = np.flatnonzero(group + step < len(heads) - 1)
        found.append((k, heads[group[k] + step]))
        k = np.flatnonzero(group - step >= 0)
        found.append((heads[group[k] - step + 1] - 1, k))
    first, second = (np.concatenate(x) for x in zip(*found))
    period = at[second] - at[first]
    good = (name[first] == name[second]) & (period >= length) & (period < 2 * length)
    return at[first[good]], period[good]


def _extended(levels: list[np.ndarray], at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of the longest stretches around ``at`` that keep ``period``."""
    size = len(levels[0])
    first, last = at.copy(), at.copy()
    for level in range(len(levels) - 1, -1, -1):
        names, step = levels[level], 1 << level
        ahead = np.minimum(last + period, size - 1)
        last += step * ((last + period < size) & (names[np.minimum(last, size - 1)] == names[ahead]))
        back = np.maximum(first - step, 0)
        first -= step * ((first >= step) & (names[back] == names[np.minimum(back + period, size - 1)]))
    return first, last + period


def find_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs of a few texts, by text, start and period."""
    texts = len(words.bounds) - 1
    row = np.repeat(np.arange(texts), np.diff(words.bounds))
    at = np.arange(len(row)) + row  # one free position parts two texts
    levels = basic_factors(words.hashes ^ mix(row), at, len(row) + texts)
    first, last, period = (np.zeros(0, np.int64) for _ in range(3))
    for level, names in enumerate(levels):
        begin, q = _proposals(names, 1 << level)
        order = np.lexsort((begin, q))
        begin, q = begin[order], q[order]
        fresh = np.ones(len(q), bool)
        fresh[1:] = (np.diff(q) != 0) | (np.diff(begin) > 1)  # neighbours belong to the same run
        begin, q = begin[fresh], q[fresh]
        left, right = _extended(levels, begin, q)
        long = right - left >= np.maximum(MIN_WORDS, 2 * q)
        first, last, period = (np.concatenate(x) for x in ((first, left[long]), (last, right[long]), (period, q[long])))
    order = np.lexsort((period, last, first))
    first, last, period = first[order], last[order], period[order]
    least = np.ones(len(first), bool)
    least[1:] = (np.diff(first) != 0) | (np.diff(last) != 0)
    first, last, period = first[least], last[least], period[least]
    text = np.searchsorted(words.bounds[1:] + np.arange(1, texts + 1), first, "right")
    order = np.lexsort((period, first))
    return text[order], (first - words.bounds[text] - text)[order], (last - first)[order], period[order]


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the ``runs`` of every text and the text ``collapsed`` to the first period of each run.

    A run is (start, length, period), in words from 0; runs are in order of start, then period. The
    collapsed text joins the words that stay by one space. Columns of these names are replaced; null
    and empty texts have no runs and collapse to an empty text. Words are compared by 64-bit hashes.
    """
    docs = docs.drop(runs, collapsed)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            for words in word_slices(texts, lower=False):
                row, start, length, period = find_runs(words)
                change = np.zeros(len(words.starts) + 1, np.int64)
                begin = words.bounds[row] + start
                np.add.at(change, begin + period, 1)
                np.add.at(change, begin + length, -1)
                stays = change.cumsum()[:-1] == 0
                kept = [
                    b" ".join(words.data[words.rows[k] : words.rows[k + 1]].tobytes().split())
                    if stays[lo:hi].all()
                    else b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[lo:hi][stays[lo:hi]], words.ends[lo:hi][stays[lo:hi]]))
                    for k, (lo, hi) in enumerate(zip(words.bounds, words.bounds[1:]))
                ]
                ends = np.searchsorted(row, np.arange(len(kept) + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], RUN.names))
                columns = [*batch.slice(words.first, words.last - words.first).columns, lists, pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, runs, collapsed])

    added = [T.StructField(runs, T.ArrayType(RUN)), T.StructField(collapsed, T.StringType())]
    return docs.mapInArrow(search, T.StructType([*docs.schema.fields, *added]))


def run_summary(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. Documents without runs
    have nulls there. Digests are SHA-256 of ``start,length,period`` lines and of the collapsed text.
    """
    found = with_runs(docs.select(key, text), text)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("s"), (-r.period).alias("p"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(key, F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.array_join(lines, "").alias("lines"), "collapsed").select(
        key,
        "n_runs",
        (-F.col("longest.s")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.p")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.p").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
