"""Quality classifier: a generalised additive model with pairwise interactions.

The score of a document is a sum of lookups: one table per feature and one per pair of features,
indexed by the feature's bin. Tables are learned by cyclic boosting: each round fits a shallow
tree to the gradient of every feature in turn, then the same is done for the pairs whose
residuals interact most. Features are shapes of the text alone, so no label, language or source
enters a score.

Null and empty texts have zero for every feature and get a score like any other row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phonelake.llm.words import row_sums, word_slices

FEATURES = (
    "words", "word_length", "upper", "digit", "stop_marks", "other_marks", "non_ascii", "lines",
    "one_letter_words", "long_words", "doubled_words", "distinct_words", "marked_ends", "line_words",
)

_KIND = np.full(256, 4, np.uint8)  # 0 lower case, 1 upper case, 2 digit, 3 stop mark, 4 other mark
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 5
_KIND[list(b".,;:?'\"-")] = 3
_KIND[[9, 10, 11, 12, 13, 32]] = 6


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of :data:`FEATURES` per text."""
    out = np.zeros((len(texts), len(FEATURES)))
    for w in word_slices(texts):
        kind = _KIND[w.data]
        size = np.maximum(np.diff(w.rows), 1)
        share = lambda k: row_sums(kind == k, w.rows) / size
        words = np.diff(w.bounds)
        per_word = lambda values: row_sums(values, w.bounds) / np.maximum(words, 1)
        length = w.ends - w.starts
        row = np.repeat(np.arange(len(words)), words)
        order = np.lexsort((w.hashes, row))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(w.hashes[order]) != 0) | (np.diff(row[order]) != 0)
        again = np.zeros(len(length), bool)
        again[1:] = (w.hashes[1:] == w.hashes[:-1]) & (row[1:] == row[:-1])
        lines = row_sums(w.data == 10, w.rows) + 1
        out[w.first : w.last] = np.column_stack(
            [
                words, per_word(length), share(1), share(2), share(3), share(4), share(5), lines,
                per_word(length == 1), per_word(length > 15), per_word(again), per_word(new),
                per_word(kind[w.ends - 1] == 4), words / lines,
            ]
        )
    return out


@dataclass
class QualityModel:
    """Bin edges per feature, a lookup table per feature and per pair, and the intercept."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]
    base: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, features[:, k], "right") for k, e in enumerate(self.edges)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is of good quality."""
        at = self.bins(features)
        total = np.full(len(features), self.base)
        for k, table in enumerate(self.tables):
            total += table[at[:, k]]
        for a, b, table in self.pairs:
            total += table[at[:, a], at[:, b]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray, splits: int) -> np.ndarray:
    """Leaf value of every bin for the best ``splits`` cuts, each chosen greedily."""
    g, h = np.concatenate([[0], gradient.cumsum()]), np.concatenate([[0], weight.cumsum()])
    worth = lambda lo, hi: (g[hi] - g[lo]) ** 2 / (h[hi] - h[lo] + 1)
    cuts = [0, len(gradient)]
    for _ in range(splits):
        best = (1e-9, None)
        for lo, hi in zip(cuts, cuts[1:]):
            if hi - lo > 1:
                mid = np.arange(lo + 1, hi)
                gain = worth(lo, mid) + worth(mid, hi) - worth(lo, hi)
                best = max(best, (float(gain.max()), int(mid[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.zeros(len(gradient))
    for lo, hi in zip(cuts, cuts[1:]):
        out[lo:hi] = (g[hi] - g[lo]) / (h[hi] - h[lo] + 1)
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf value of every cell for the best pair of cuts, one on each feature."""

    def sums(grid: np.ndarray) -> list[np.ndarray]:
        low = grid.cumsum(0).cumsum(1)
        rows, columns = low[:, -1:] - low, low[-1:] - low
        return [low, rows, columns, low[-1, -1] - low - rows - columns]

    leaves = [(g, g / (h + 1)) for g, h in zip(sums(gradient), sums(weight))]
    cut = np.unravel_index(sum(g * value for g, value in leaves).argmax(), gradient.shape)
    low, rows, columns, rest = (value[cut] for _, value in leaves)
    out = np.full(gradient.shape, rest)
    out[: cut[0] + 1], out[:, : cut[1] + 1] = rows, columns
    out[: cut[0] + 1, : cut[1] + 1] = low
    return out


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, bins: int = 24, rounds: int = 120, pairs: int = 6, rate: float = 0.15
) -> QualityModel:
    """Cyclic boosting over features, then over the ``pairs`` strongest interactions."""
    y = labels.astype(float)
    share = (y.sum() + 1) / (len(y) + 2)
    cuts = np.linspace(0, 1, bins + 1)[1:-1]
    edges = [np.unique(np.quantile(features[:, k], cuts)) if len(y) else np.zeros(0) for k in range(features.shape[1])]
    model = QualityModel(edges, [np.zeros(len(e) + 1) for e in edges], [], float(np.log(share / (1 - share))))
    if not len(y):
        return model
    at = model.bins(features)
    total = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            leaf = rate * _tree(np.bincount(at[:, k], g, len(table)), np.bincount(at[:, k], h, len(table)), 2)
            table += leaf
            total += leaf[at[:, k]]

    def grid(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        shape = len(model.tables[a]), len(model.tables[b])
        cell = at[:, a] * shape[1] + at[:, b]
        return tuple(np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes())

    def interaction(pair: tuple[int, int]) -> float:
        g, h = grid(*pair)
        return float((g**2 / (h + 1)).sum())

    for a, b in sorted(combinations(range(len(edges)), 2), key=interaction, reverse=True)[:pairs]:
        table = np.zeros((len(model.tables[a]), len(model.tables[b])))
        for _ in range(rounds // 4):
            g, h = grid(a, b)
            leaf = _quadrants(g, h)
            table += rate * leaf
            total += rate * leaf[at[:, a], at[:, b]]
        model.pairs.append((a, b, table))
    return model


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", max_rows: int = 20_000
) -> QualityModel:
    """Learn from at most ``max_rows`` labelled documents, picked by a hash of their key.

    Rows without a key or label are not used. The picked keys are few by definition, so they
    are sent to the documents rather than the documents to them.
    """
    picked = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
        .select(key, F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64(key), "label")
        .limit(max_rows)
    )
    rows = docs.select(key, text).join(F.broadcast(picked), key).select(key, text, "label")
    schema = f"label int, key string, {', '.join(f'{name} double' for name in FEATURES)}"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_features(batch.column(1)).T
            names = ["label", "key", *FEATURES]
            yield pa.RecordBatch.from_arrays([batch.column(2), pc.cast(batch.column(0), pa.string()), *map(pa.array, values)], names)

    sample = rows.mapInArrow(measure, schema).toPandas().sort_values(["key", "label"])
    return fit_additive_model(sample[list(FEATURES)].to_numpy(), sample["label"].to_numpy())


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the model's score between 0 and 1 in ``column`` (replaced if it exists)."""
    docs = docs.drop(column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(text_features(batch.column(batch.schema.get_field_index(text))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, column])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField(column, T.DoubleType())]))
