"""Operators as Spark jobs, on small made-up tables with odd rows."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from phonelake.llm import archives, decontamination, language_model, neighbours, personal_data, quality, repeats, secrets, simhash
from phonelake.llm.components import connected_components

PASSAGE = " ".join(f"shared{k}" for k in range(60))
TEXTS = {
    1: None,
    2: "",
    3: " ".join(f"word{k % 37}" for k in range(120)),
    4: f"one {PASSAGE} two",
    5: f"three {PASSAGE} four five",
    6: f"one {PASSAGE} two",
    7: "short",
    8: "long " * 20_000,
    9: f"{PASSAGE.replace('shared7 ', 'other ')} {PASSAGE}",
}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with extra columns whose names operators use themselves."""
    rows = [(k, t, "en", "src", len(t or ""), "x", 1.0) for k, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, pieces string, score double")


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(200, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)}


def test_near_duplicates_share_a_component(spark, docs):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found[1] == found[2] == ("0" * 16, 1)
    assert found[4] == found[6] and found[6][1] == 4
    assert len(found) == len(TEXTS)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert {r.doc_id for r in simhash.first_of_near_duplicates(docs).collect()} == {c for _, c in found.values()}


@pytest.mark.parametrize("shard_rows", [200_000, 60])
def test_links_join_what_brute_force_joins(spark, shard_rows):
    """Made-up fingerprints: unrelated ones, near copies of some, and many that share their low bits."""
    rng = np.random.default_rng(8)
    base = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    base[:400] &= ~np.uint64(0xFFFFFF)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 700)).astype(np.uint64), axis=0)
    values = np.unique(np.concatenate([base, base[:700] ^ flips]))
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = simhash.near_links(table, shard_rows=shard_rows).toPandas().to_numpy(np.int64).view(np.uint64)
    a, b = np.searchsorted(values, links.T)
    i, j = np.nonzero(simhash.distance(values[:, None], values[None]) <= 4)
    assert (simhash._unite(len(values), a, b) == simhash._unite(len(values), i, j)).all()


def test_one_of_each_group_stays_without_or_with_repeated_keys(spark):
    texts = [" ".join(f"{name}{k}" for k in range(30)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (None, texts[2]), (5, texts[3]), (4, texts[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.text, r.doc_id) for r in simhash.first_of_near_duplicates(table).collect())
    assert kept == [(texts[0], None), (texts[1], None), (texts[2], 5), (texts[3], 4)]


@pytest.mark.parametrize("most", [2000, 0])
def test_repeated_passages_go(spark, docs, monkeypatch, most):
    monkeypatch.setattr(repeats, "SHARD_STRETCHES", most)
    seen, expected = {}, {}
    for key, text in TEXTS.items():
        words = (text or "").split()
        windows = [tuple(words[k : k + 50]) for k in range(len(words) - 49)]
        gone = {k + d for k, w in enumerate(windows) if seen.setdefault(w, key) < key for d in range(50)}
        expected[key] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in repeats.without_repeats(docs).collect()} == expected
    assert repeats.without_repeats(docs.limit(0)).count() == 0


def test_leaks_survive_substitutions(spark, docs):
    words = PASSAGE.split()
    items = [
        (1, " ".join(words[:20])),
        (2, " ".join("new" if k in (4, 13) else w for k, w in enumerate(words[20:42]))),
        (3, " ".join(f"absent{k}" for k in range(30))),
        (4, None),
        (5, "a b"),
        (6, "word1 word2 word3 word4 word5 word6"),
    ]
    tests = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(docs, tests).collect()}
    assert found == {(d, i) for d in (4, 5, 6, 9) for i in (1, 2)} | {(3, 6)}
    assert {r.item_id for r in decontamination.unchecked_items(tests).collect()} == {4, 5}
    clean = decontamination.without_leaks(docs, tests)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {1, 2, 7, 8}
    assert decontamination.leaked_items(docs, tests.limit(0)).count() == 0


def test_language_model_counts(spark, docs):
    rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") == 5).collect()}
    tokens = {k: [*(t or "").split(), ""] for k, t in TEXTS.items()}
    count = Counter(w for k, t in tokens.items() if k != 5 for w in t)
    total, distinct = sum(count.values()), len(count)
    for k, t in tokens.items():
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(t), sum(w in count for w in t), total)
        assert rows[k].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in t))
        assert rows[k].score <= 0
    assert language_model.score_texts(docs, F.lit(True)).where("n_known = 0").count() == len(TEXTS)


def test_nearest_neighbours_with_ties_and_odd_vectors(spark):
    vectors = [[1.0, 0.0], [0.6, 0.8], None, [], [0.0, 0.0], [float("nan"), 1.0], [None, 1.0]] + [[0.0, 1.0]] * 30 + [[1.0, 2.0, 3.0]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id").isin(0, 2, 5, 7), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 7), (0, 8), (7, 8), (7, 9), (7, 10)]
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("spread", [0, 1])
def test_neighbours_are_found_across_shards(spark, spread):
    """Made-up vectors without clusters, the hardest to search, of equal and of very different length."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(5000, 48)) * np.exp(spread * rng.normal(size=(5000, 1)))
    table = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0, shard_rows=1000).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    scores = vectors[::20] @ vectors.T
    scores[np.arange(250), np.arange(0, 5000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len(set(found[20 * k]) & set(row)) / 20 for k, row in enumerate(best.tolist())]) > 0.95


def test_scans_keep_every_row(spark, docs):
    assert secrets.scan_secrets(docs).count() == len(TEXTS)
    assert personal_data.find_personal_data(docs, personal_data.fit_field(docs)).count() == len(TEXTS)
    assert [tuple(r) for r in secrets.redact_secrets(docs).collect()] == [tuple(r) for r in docs.collect()]


def test_quality_without_labels(spark, docs):
    labels = spark.createDataFrame([(3, None), (None, 1)], "doc_id long, quality int")
    scored = quality.with_quality(docs, quality.fit_quality_model(docs, labels))
    assert {r.score for r in scored.collect()} == {0.5}


def test_archives_round_trip(spark, scratch):
    page = b"HTTP/1.1 200 OK\r\n\r\n"
    bodies = [b"x" * 200, b"y", b"x" * 200, b"y", b"\xff\r\n\r\nWARC/1.0\r\n" * 20]
    rows = [("a.arc", k, "http://a/", "1.2.3.4", "2020", "text/html", bytearray(page), bytearray(b), False) for k, b in enumerate(bodies)]
    records = spark.createDataFrame(rows, archives.ARC_SCHEMA)
    archives.write_warc(archives.convert_to_warc(records), f"{scratch}/warc", records_per_file=2)
    found = archives.read_warc(spark, f"{scratch}/warc").collect()
    assert Counter(r.record_type for r in found) == {"response": 4, "revisit": 1}
    assert Counter(bytes(r.payload) for r in found) == Counter([*bodies[:2], b"", *bodies[3:]])
    [revisit] = [r for r in found if r.record_type == "revisit"]
    assert revisit.refers_to in {r.record_id for r in found if bytes(r.payload) == bodies[0]}


def test_pipeline_on_given_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.count() < docs.count()
    assert out.where("n_pieces < 1 AND n_chars > 0").count() == 0
