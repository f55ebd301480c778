"""Language-model scores of whole tables. All texts are made up for the tests."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from phonelake.llm import language_model


def chain_texts(n, seed=1):
    """Texts in which every word allows only a few next ones."""
    rng = np.random.default_rng(seed)
    following = rng.integers(0, 60, (60, 3))
    for _ in range(n):
        words = [int(rng.integers(60))]
        while rng.random() > 0.03:
            words.append(int(following[words[-1], rng.integers(3)]))
        yield " ".join(f"w{w}" for w in words)


def scored(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    return {r.doc_id: r for r in found if r.doc_id is not None}, found


@pytest.fixture(scope="module")
def rows():
    odd = [None, "", "  ", "unseen", "W1 w1 w1", "x" * 100_000, "w1 " * 20_000]
    return [(k, text, "") for k, text in enumerate(itertools.chain(odd, chain_texts(600)))] + [(None, "w1 w2", None)]


def test_scores_do_not_depend_on_where_pairs_are_seated(spark, rows, monkeypatch):
    counted, _ = scored(spark, rows)
    monkeypatch.setattr(language_model, "HOT", (3, 4))
    monkeypatch.setattr(language_model, "BUCKET_TOKENS", 5000)
    dealt, every = scored(spark, rows)
    assert len(every) == len(rows) and counted.keys() == dealt.keys()
    for key, row in counted.items():
        assert row[:6] == pytest.approx(dealt[key][:6])
        assert row.score == pytest.approx(dealt[key].score, rel=0.03, abs=0.3)  # few samples are averaged
    assert sum(r.score for r in counted.values()) == pytest.approx(sum(r.score for r in dealt.values()), rel=0.01)
    held = [r for k, r in dealt.items() if k % 5 == 0 and k > 10]
    tokens = sum(r.n_tokens for r in held)
    assert 10 ** (-sum(r.score for r in held) / tokens) < 5 < 30 < 10 ** (-sum(r.base_score for r in held) / tokens)


def test_every_pair_counts_however_rare_its_words(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HOT", (2, 2))
    texts = [f"a{k} b{k}" for k in range(1, 1000) if k % 5 for _ in range(2)]
    rows = [(5 * k + 1, text, "") for k, text in enumerate(texts)] + [(0, "a7 b7", ""), (5, "a7 b8", "")]
    found, _ = scored(spark, rows)
    assert found[0].base_score == pytest.approx(found[5].base_score)
    assert found[0].score > found[5].score + 1


def test_without_training_texts(spark):
    found, _ = scored(spark, [(0, "a b", ""), (5, None, "")])
    assert {(k, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for k, r in found.items()} == {(0, 3, 0, 0, 0.0), (5, 1, 0, 0, 0.0)}
    assert all(np.isfinite(r.score) for r in found.values())
    assert scored(spark, [])[1] == []
