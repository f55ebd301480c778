"""Vectorised words and word hashes of a batch of texts.

A word is a maximal run of bytes other than space and 0x09-0x0D. All hashes are 64-bit
polynomial hashes read from prefix sums, so a batch costs a few array operations instead of a
Python call per word, and equal words get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (a bijection)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


#: One random-looking 64-bit code per byte.
CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, _INVERSE):
        steps = np.full(size, factor, _U)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` or more powers of the hash base and of its inverse."""
    return _powers(1 << max(20, int(n).bit_length()))


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`range_hashes` reads the hash of any range."""
    up, _ = powers(len(codes) + 1)
    out = np.zeros(len(codes) + 1, _U)
    np.cumsum(codes * up[: len(codes)], out=out[1:])
    return out


def range_codes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Like :func:`range_hashes`, but only the leading bits look random."""
    _, down = powers(len(prefix))
    return (prefix[ends] - prefix[starts]) * down[starts]


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the ranges ``[start, end)``; equal content gives equal hashes."""
    return mix(range_codes(prefix, starts, ends))


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in order of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, _U)
    at = np.arange(n)
    return range_hashes(prefix_hashes(words), at, at + size)


@dataclass
class Words:
    """The words of a few consecutive texts: rows ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray
    rows: np.ndarray  # byte offset of every text, and the end
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # index of every text's first word, and the end


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of every row; nulls are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def row_slices(offsets: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` each; a longer text is a range of its own."""
    n, lo = len(offsets) - 1, 0
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + max_bytes, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def word_slices(texts: pa.Array, lower: bool = True, max_bytes: int = 1 << 20) -> Iterator[Words]:
    """The words of a string column, a bounded slice at a time. ``lower`` folds A-Z."""
    data, offsets = text_buffers(texts)
    codes = CODES[LOWER] if lower else CODES
    for lo, hi in row_slices(offsets, max_bytes):
        part = data[offsets[lo] : offsets[hi]]
        rows = offsets[lo : hi + 1] - offsets[lo]
        solid = ~SPACE[part]
        cut = np.zeros(len(part) + 1, bool)
        cut[rows] = True
        before, after = np.ones(len(part), bool), np.ones(len(part), bool)
        before[1:] = ~solid[:-1]
        after[:-1] = ~solid[1:]
        starts = np.flatnonzero(solid & (before | cut[:-1]))
        ends = np.flatnonzero(solid & (after | cut[1:])) + 1
        hashes = range_hashes(prefix_hashes(codes[part]), starts, ends)
        yield Words(lo, hi, part, rows, starts, ends, hashes, np.searchsorted(starts, rows))


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds; empty ranges give zero."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]
