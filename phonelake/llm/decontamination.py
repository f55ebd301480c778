"""Benchmark decontamination with spaced seeds.

A seed is a fixed mask over consecutive words: positions marked 0 are ignored, so a hash of the
others survives substituted words. Test items are hashed under every mask; documents are hashed
the same way at each word and joined to them. Around each hit the item is laid over the document;
of the stretches of which at most a fifth differs, the one with most matches is kept when it has
enough of them. The masks are chosen so that every such stretch has a hit, wherever its
substituted words are.

Words are lower-cased (A-Z). Null and empty texts have no leaks; items of fewer than
``MIN_WORDS`` words say too little to prove one and are left out (:func:`unchecked_items` lists them). Repeated items are found like
single ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.llm.words import Words, mix, word_slices

MIN_WORDS, LONG_WORDS = 5, 10
#: Masks for items of at least ``LONG_WORDS`` words, and for shorter ones.
SEEDS = ("11010011", "111011", "11111")
SHORT_SEEDS = ("11101", "11011", "10111", "1111")
#: Fewest matching words of a leak (of a shorter item, this share), and their least share of the stretch.
MIN_MATCHES, MIN_SHARE = 12, 0.8
#: Test text sent to the executors at once; larger benchmarks take several passes.
BLOCK_BYTES = 8 << 20
_SLOTS = 20
#: Words compared at once when hits are sifted.
_SIFTED = 1 << 20


def seed_hashes(words: np.ndarray, seed: str) -> np.ndarray:
    """Hash of the words under the mask's ones, for every position where the mask fits."""
    n = len(words) - len(seed) + 1
    total = np.full(max(n, 0), len(seed), np.uint64)
    for k, sign in enumerate(seed):
        if sign == "1" and n > 0:
            total += words[k : k + n] * np.uint64((0x9E3779B97F4A7C15 * (2 * k + 1)) % (1 << 64))
    return mix(total)


@dataclass
class ItemIndex:
    """Sorted seed hashes of test items, with the item and word each belongs to."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: list[str]
    keys: list[np.ndarray]
    items: list[np.ndarray]
    places: list[np.ndarray]
    slots: list[np.ndarray]  # which leading bits occur: a cheap first test


def index_items(ids: list[int], texts: list[str | None]) -> ItemIndex:
    words = [w.hashes[a:b] for w in word_slices(pa.array(texts, pa.string())) for a, b in zip(w.bounds, w.bounds[1:])]
    index = ItemIndex(ids, words, [], [], [], [], [])
    long_items = [k for k, w in enumerate(words) if len(w) >= LONG_WORDS]
    short_items = [k for k, w in enumerate(words) if MIN_WORDS <= len(w) < LONG_WORDS]
    for seed, own in [*((s, long_items) for s in SEEDS), *((s, short_items) for s in SHORT_SEEDS)]:
        found = [seed_hashes(words[k], seed) for k in own]
        if not found:
            continue
        keys = np.concatenate(found)
        order = np.argsort(keys, kind="stable")
        slots = np.zeros(1 << _SLOTS, bool)
        slots[keys >> np.uint64(64 - _SLOTS)] = True
        index.seeds.append(seed)
        index.keys.append(keys[order])
        index.items.append(np.repeat(own, [len(x) for x in found])[order])
        index.places.append(np.concatenate([np.arange(len(x)) for x in found])[order])
        index.slots.append(slots)
    return index


def _hits(w: Words, index: ItemIndex) -> np.ndarray:
    """Distinct (row, item, document word under the item's first word) of all seed hits."""
    found = []
    for seed, keys, items, places, slots in zip(index.seeds, index.keys, index.items, index.places, index.slots):
        hashes = seed_hashes(w.hashes, seed)
        at = np.flatnonzero(slots[hashes >> np.uint64(64 - _SLOTS)])
        lo, hi = np.searchsorted(keys, hashes[at]), np.searchsorted(keys, hashes[at], "right")
        row = np.searchsorted(w.bounds, at, "right") - 1
        real = (hi > lo) & (at + len(seed) <= w.bounds[row + 1])
        at, lo, row, times = at[real], lo[real], row[real], (hi - lo)[real]
        entry = np.repeat(lo - np.cumsum(times) + times, times) + np.arange(times.sum())
        found.append(np.column_stack([np.repeat(row, times), items[entry], np.repeat(at, times) - places[entry]]))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)


def _least_matches(words: np.ndarray | int) -> np.ndarray:
    """Fewest matching words that make a leak of an item with so many words."""
    return np.minimum(MIN_MATCHES, MIN_SHARE * words)


def _sift(w: Words, index: ItemIndex, hits: np.ndarray) -> np.ndarray:
    """The hits around which enough words match for a leak; common phrases alone do not."""
    row, item, begin = hits.T
    sizes = np.array([len(x) for x in index.words], np.int64)
    starts, flat = np.cumsum(sizes) - sizes, np.concatenate([*index.words, np.zeros(0, np.uint64)])
    lo, hi = np.maximum(begin, w.bounds[row]), np.minimum(begin + sizes[item], w.bounds[row + 1])
    n, kept = hi - lo, np.zeros(len(hits), bool)
    block = np.cumsum(n) // _SIFTED
    for part in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(block)) + 1):
        first = np.cumsum(n[part]) - n[part]
        at = np.arange(n[part].sum()) - np.repeat(first - lo[part], n[part])
        same = w.hashes[at] == flat[at + np.repeat((starts[item] - begin)[part], n[part])]
        kept[part] = np.add.reduceat(same, first, dtype=np.int64) >= _least_matches(sizes[item[part]])
    return hits[kept]


def _best_stretch(same: np.ndarray) -> tuple[int, int, int]:
    """(matches, start, end) of the stretch with most matches among those with a share of ``MIN_SHARE``."""
    weigh = round(MIN_SHARE / (1 - MIN_SHARE))  # a share is reached when matches make up for the rest
    gain = np.concatenate([[0], np.where(same, 1, -weigh).cumsum()])
    start = np.searchsorted(-np.minimum.accumulate(gain), -gain)  # the longest stretch to each end
    count = np.concatenate([[0], same.cumsum()])
    end = int((count - count[start]).argmax())
    first = int(start[end])
    matches = int(count[end] - count[first])
    return matches, first + int(same[first:end].argmax()) if matches else first, end


def find_leaks(texts: pa.Array, index: ItemIndex) -> list[tuple[int, int, int, int, int, int]]:
    """(row, item id, first document word, first item word, words, matches), best per row and item."""
    best: dict[tuple[int, int], tuple] = {}
    for w in word_slices(texts):
        for row, item, begin in _sift(w, index, _hits(w, index)).tolist():
            words, first, last = index.words[item], int(w.bounds[row]), int(w.bounds[row + 1])
            lo, hi = max(begin, first), min(begin + len(words), last)
            matches, start, end = _best_stretch(w.hashes[lo:hi] == words[lo - begin : hi - begin])
            if matches >= _least_matches(len(words)):
                key = w.first + row, index.ids[item]
                leak = (matches, first - lo - start, lo + start - first, lo + start - begin, end - start)
                best[key] = max(best.get(key, leak), leak)
    return [(*key, x[2], x[3], x[4], x[0]) for key, x in best.items()]


def _blocks(tests: DataFrame, item: str, text: str) -> Iterator[ItemIndex]:
    """Indexes of all test items, each over about ``BLOCK_BYTES`` of text."""
    tests = tests.where(F.col(item).isNotNull() & F.col(text).isNotNull()).select(item, text)
    size = tests.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for k in range(blocks):
        rows = tests.where(F.pmod(F.xxhash64(item), F.lit(blocks)) == k).collect()
        yield index_items([r[0] for r in rows], [r[1] for r in rows])


def unchecked_items(tests: DataFrame, text: str = "text") -> DataFrame:
    """The test items that are never looked for, as they have too few words; null texts have none."""
    words = F.size(F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))
    return tests.where(F.col(text).isNull() | (words < MIN_WORDS))


def leaked_items(docs: DataFrame, tests: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """One row per document and test item found in it, with where and how much of it."""
    schema = T.StructType(
        [docs.schema[key], tests.schema[item], *(T.StructField(n, T.LongType()) for n in ("doc_word", "item_word", "words", "matches"))]
    )
    docs = docs.select(key, text)
    parts = []
    for index in _blocks(tests, item, text):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = find_leaks(batch.column(1), shared.value)
                columns = [list(c) for c in zip(*leaks)] or [[] for _ in range(6)]
                rows = batch.column(0).take(pa.array(columns[0], pa.int64()))
                yield pa.RecordBatch.from_arrays([rows, *(pa.array(c, pa.int64()) for c in columns[1:])], schema.names)

        parts.append(docs.mapInArrow(search, schema))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionAll(part)
    return out


def without_leaks(docs: DataFrame, tests: DataFrame, text: str = "text", item: str = "item_id") -> DataFrame:
    """The documents in which no test item is found, with all their columns."""
    for index in _blocks(tests, item, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                leaks = find_leaks(batch.column(batch.schema.get_field_index(text)), shared.value)
                clean[[leak[0] for leak in leaks]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
