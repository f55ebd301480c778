"""SentencePiece encoding and decoding by batched Viterbi search.

Texts are cut before runs of spaces and around bytes that no piece holds, where no piece can cross. Distinct
cuts of equal length advance together: at every byte the hashes of all substrings that end there
are looked up among the sorted hashes of the pieces, and the best sum of log probabilities and
its backpointer are kept for the whole group at once. Bytes that no piece covers become byte pieces,
so decoding always gives back the exact text.

Models without probabilities (merge ranks only) get Zipf's law over the ranks. Null texts have
null pieces and empty texts none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from phonelake.llm.words import CODES, powers, prefix_hashes, range_codes, range_hashes, row_slices, text_buffers

_MARK, _SLICE, _SHIFT = "▁", 1 << 20, np.uint64(44)


@dataclass
class Pieces:
    """A vocabulary: sorted hashes with their ids and scores, and the bytes of every id."""

    keys: np.ndarray
    slots: np.ndarray  # which leading bits occur among the keys: a cheap first test
    ids: np.ndarray
    scores: np.ndarray
    lengths: np.ndarray  # byte lengths that occur, longest first
    alone: np.ndarray  # bytes that occur in no piece but their own
    byte_ids: np.ndarray
    byte_score: float
    data: np.ndarray
    offsets: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model with byte fallback. Spaces replace the model's space mark."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.vocab_size()
    names, byte_ids, normal = [b""] * size, np.zeros(256, np.int32), []
    for k in range(size):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            names[k] = bytes([int(piece[1:-1], 16)])
            byte_ids[names[k][0]] = k
        elif not (model.is_control(k) or model.is_unknown(k) or model.is_unused(k)):
            names[k] = piece.replace(_MARK, " ").encode()
            normal.append(k)
    scores = np.array([model.get_score(k) for k in normal])
    if (scores == np.round(scores)).all():
        ranks = np.empty(len(scores))
        ranks[np.argsort(-scores, kind="stable")] = np.arange(len(scores))
        scores = -np.log(ranks + 10)
    data = np.frombuffer(b"".join(names), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in names])])
    normal = np.array(normal)
    keys = np.concatenate([_hashes(np.frombuffer(names[k], np.uint8)) for k in normal])
    order = np.argsort(keys)
    slots = np.zeros(1 << 20, bool)
    slots[keys >> _SHIFT] = True
    lengths = np.unique([len(names[k]) for k in normal])[::-1]
    alone = np.ones(256, bool)
    alone[list({byte for k in normal for byte in names[k]})] = False
    return Pieces(keys[order], slots, normal[order].astype(np.int32), scores[order], lengths, alone, byte_ids, scores.min() - 10, data, offsets)


def _hashes(data: np.ndarray) -> np.ndarray:
    return range_codes(prefix_hashes(CODES[data]), np.array([0]), np.array([len(data)]))


def _ragged(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes ``start .. start + count`` of every row, one after another."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _viterbi(prefix: np.ndarray, data: np.ndarray, starts: np.ndarray, size: int, p: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of cuts of ``size`` bytes, flat, and how many each cut has."""
    n, (_, down) = len(starts), powers(len(prefix))
    best, back, piece = np.zeros((size + 1, n)), np.zeros((size + 1, n), np.int32), np.zeros((size + 1, n), np.int32)
    for end in range(1, size + 1):
        fits = p.lengths[p.lengths <= end]
        best[end] = best[end - 1] + p.byte_score
        back[end] = end - 1
        piece[end] = p.byte_ids[data[starts + end - 1]]
        if not len(fits):
            continue
        begin = starts + end - fits[:, None]
        keys = ((prefix[starts + end] - prefix[begin]) * down[begin]).ravel()
        maybe = np.flatnonzero(p.slots[keys >> _SHIFT])
        at = np.searchsorted(p.keys, keys[maybe])
        at[at == len(p.keys)] = 0
        real = p.keys[at] == keys[maybe]
        at, (fit, row) = at[real], np.divmod(maybe[real], n)
        total = np.full((len(fits), n), -np.inf)
        total[fit, row] = p.scores[at] + best[end - fits[fit], row]
        choice = total.argmax(0)
        won = (choice[row] == fit) & (total[fit, row] > best[end, row])
        fit, row, at = fit[won], row[won], at[won]
        best[end, row] = total[fit, row]
        back[end, row] = end - fits[fit]
        piece[end, row] = p.ids[at]
    used, place, row = np.zeros((n, size), bool), np.full(n, size), np.arange(n)
    while len(row):  # pieces are noted where they end, so they read in order
        used[row, place - 1] = True
        place = back[place, row]
        row, place = row[place > 0], place[place > 0]
    return piece[1:].T[used], used.sum(1)


def encode_texts(texts: pa.Array, p: Pieces) -> Iterator[tuple[int, int, pa.ListArray]]:
    """(first row, last row, piece ids) of a bounded slice of texts at a time."""
    raw, offsets = text_buffers(texts)
    for lo, hi in row_slices(offsets, _SLICE):
        rows = offsets[lo : hi + 1] - offsets[lo]
        full = np.diff(rows) > 0
        data = np.insert(raw[offsets[lo] : offsets[hi]], rows[:-1][full], 32)  # each text begins with a space
        rows = np.concatenate([[0], np.cumsum(np.diff(rows) + full)])
        space, alone = data == 32, p.alone[data]
        cut = space | alone
        cut[1:] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
        cut[rows[:-1][full]] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(starts, append=len(data))
        prefix = prefix_hashes(CODES[data])
        _, first, which = np.unique(range_hashes(prefix, starts, starts + sizes), return_index=True, return_inverse=True)
        counts, flat, begins, done = np.zeros(len(first), np.int64), [], np.zeros(len(first), np.int64), 0
        for size in np.unique(sizes[first]):
            group = np.flatnonzero(sizes[first] == size)
            for part in np.array_split(group, 1 + len(group) * int(size) // (1 << 19)):
                ids, counts[part] = _viterbi(prefix, data, starts[first[part]], int(size), p)
                begins[part] = done + np.cumsum(counts[part]) - counts[part]
                done += len(ids)
                flat.append(ids)
        per_cut = counts[which]
        ids = np.concatenate(flat)[_ragged(begins[which], per_cut)] if flat else np.zeros(0, np.int32)
        ends = np.concatenate([[0], np.cumsum(per_cut)])[np.searchsorted(starts, rows)]
        mask = texts.slice(lo, hi - lo).is_null()
        yield lo, hi, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()), mask=mask)


def decode_pieces(ids: pa.ListArray, p: Pieces) -> pa.Array:
    """The texts that the pieces spell."""
    ends = np.asarray(ids.offsets).astype(np.int64)
    flat = np.asarray(ids.values)[ends[0] : ends[-1]]
    sizes = np.diff(p.offsets)[flat]
    data = p.data[_ragged(p.offsets[flat], sizes)]
    rows = np.concatenate([[0], np.cumsum(sizes)])[ends - ends[0]]
    full = np.diff(rows) > 0
    data = np.delete(data, rows[:-1][full])
    rows = np.concatenate([[0], np.cumsum(np.diff(rows) - full)])
    made = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(rows.astype(np.int64)), pa.py_buffer(data)])
    return pc.if_else(ids.is_valid(), made, None).cast(pa.string())


def with_pieces(docs: DataFrame, pieces: Pieces, text: str = "text", column: str = "pieces") -> DataFrame:
    """``docs`` with the piece ids of every whole text in ``column`` (replaced if it exists)."""
    docs = docs.drop(column)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi, ids in encode_texts(batch.column(batch.schema.get_field_index(text)), shared.value):
                part = batch.slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*batch.schema.names, column])

    return docs.mapInArrow(encode, T.StructType([*docs.schema.fields, T.StructField(column, T.ArrayType(T.IntegerType()))]))


def with_decoded(docs: DataFrame, pieces: Pieces, column: str = "pieces", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the piece ids in ``column`` spell in ``text`` (replaced if it exists)."""
    docs = docs.drop(text)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.asarray(batch.column(batch.schema.get_field_index(column)).offsets)
            for lo, hi in row_slices(offsets, _SLICE // 8):
                part = batch.slice(lo, hi - lo)
                made = decode_pieces(part.column(part.schema.get_field_index(column)), shared.value)
                yield pa.RecordBatch.from_arrays([*part.columns, made], [*part.schema.names, text])

    return docs.mapInArrow(decode, T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())]))
