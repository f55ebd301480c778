"""Vector codes, word runs and balanced shards against plain Python, on small made-up tables with odd rows."""

import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from phonelake.llm import sharding, vector_codes, word_runs


def plain_codes(rows):
    """What coded_vectors states, with Python integers and a full search."""
    kept = sorted((k, v, label) for k, v, label in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = -(-max(len(v) for _, v, _ in kept) // 16)
    parts = {k: [[math.floor(256 * x) for x in (v + [0.0] * (16 * width - len(v)))[p * width : (p + 1) * width]] for p in range(16)] for k, v, _ in kept}
    books = [[parts[k][p] for k, _, _ in kept[:64]] for p in range(16)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(2):
        for p in range(16):
            members = defaultdict(list)
            for k in parts:
                members[nearest(parts[k][p], books[p])[1]].append(parts[k][p])
            for e, held in members.items():
                books[p][e] = [sum(column) // len(held) for column in zip(*held)]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = {k: [nearest(parts[k][p], books[p]) for p in range(16)] for k in parts}
    errors = {k: sum(d for d, _ in near) for k, near in found.items()}
    by_label = Counter()
    for k, _, label in kept:
        by_label[label] += errors[k]
    return {(k, "".join(f"{e:02x}" for _, e in found[k]), errors[k], by_label[label], digest) for k, _, label in kept}


@pytest.mark.parametrize("count", [300, 40])
def test_codes_equal_a_full_search(spark, count):
    draw = random.Random(count)
    rows = [(k, [round(draw.gauss(0, 1), draw.choice([1, 5])) for _ in range(32)], draw.choice([None, 1, 1, 1, 2, k])) for k in range(7, 7 + count)]
    rows += [(1, None, 1), (2, [1.0, None] * 16, 1), (3, [math.nan] * 32, 1), (4, [math.inf] * 32, 2), (5, [0.5] * 9, None), (6, [], 2)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, label int, code string").repartition(5)
    assert {tuple(r) for r in vector_codes.coded_vectors(table).collect()} == plain_codes(rows)


def test_codes_of_no_vectors_and_of_huge_ones(spark):
    table = spark.createDataFrame([(1, None, 1), (2, [1e300, -1e300], 1)], "vec_id long, embedding array<double>, label int")
    assert vector_codes.coded_vectors(table.where("vec_id = 1")).collect() == []
    assert [(r.code, r.error) for r in vector_codes.coded_vectors(table).collect()] == [("00" * 16, 0)]


def test_entry_tree_finds_the_lowest_of_the_nearest():
    draw = np.random.default_rng(1)
    for size, reach in ((1, 3), (9, 2), (64, 4), (64, 1000)):
        points, queries = draw.integers(-reach, reach, (size, 3)), draw.integers(-reach, reach, (400, 3))
        best, square = np.full(400, size), np.full(400, np.iinfo(np.int64).max)
        vector_codes.EntryTree(points).search(queries, np.arange(400), best, square)
        squares = ((queries[:, None] - points) ** 2).sum(-1)
        assert (best == squares.argmin(1)).all() and (square == squares.min(1)).all()


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                if at - start + period >= max(12, 2 * period) and at > start:
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def looping_texts():
    draw = random.Random(3)
    texts = [None, "", " \t\n", "one", "la " * 5000, "a b " * 5 + "a b", "  x" * 30, "x" * 5000 + " y"]
    for _ in range(300):
        unit = [draw.choice("aab" if draw.random() < 0.7 else "abcdefgh") for _ in range(draw.randint(1, 40))]
        words = (unit * 8)[: draw.randint(0, 120)]
        for _ in range(draw.randint(0, 3) if words else 0):
            words[draw.randrange(len(words))] = draw.choice("abz")
        texts.append(draw.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_equal_a_full_search(spark):
    texts = looping_texts()
    table = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, runs string, length int")
    found = {r.doc_id: r for r in word_runs.with_runs(table).collect()}
    summary = {r.doc_id: r for r in word_runs.run_summary(table).collect()}
    for key, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert [tuple(r) for r in found[key].runs] == runs
        assert (found[key].text, found[key].length, found[key].collapsed) == (text, 1, kept)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        expected = (len(runs), *best, 1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests = tuple(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept))
        assert tuple(summary[key])[1:] == expected + digests
    assert word_runs.run_summary(table.limit(0)).collect() == []


def assert_shards(rows, texts):
    """Every document once, slots without gaps, sizes even up to one document."""
    assert Counter((r.doc_id, r.text_crc32) for r in rows) == Counter((k, zlib.crc32((t or "").encode())) for k, t in texts)
    sizes, slots = Counter({k: 0 for k in range(8)}), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    assert sum(sizes.values()) == sum(len((t or "").encode()) + 1 for _, t in texts)
    largest = max(r.size for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)}


def shard_table(spark, texts):
    return spark.createDataFrame([(k, t, 1) for k, t in texts], "doc_id long, text string, shard int").repartition(4)


def test_equal_texts_share_a_shard_of_even_size(spark):
    texts = [(k, f"alone {k} " + "x" * (k % 50)) for k in range(1500)] + [(k, f"copy of {k % 150}") for k in range(1500, 2100)]
    texts += [(None, None), (None, None), (3, "é"), (3, "é")]
    rows = sharding.sharded_documents(shard_table(spark, texts)).collect()
    assert_shards(rows, texts)
    held = defaultdict(set)
    for r in rows:
        held[r.text_crc32].add(r.shard)
    assert sum(len(s) > 1 for s in held.values()) == 0


def test_a_group_too_large_for_a_shard_is_split_into_few(spark):
    texts = [(k, "the same text for all") for k in range(1000)] + [(k, f"other text, number {k // 2 if k < 1400 else k}") for k in range(1000, 3000)]
    rows = sharding.sharded_documents(shard_table(spark, texts)).collect()
    assert_shards(rows, texts)
    large = Counter(r.shard for r in rows if r.text_crc32 == zlib.crc32(b"the same text for all"))
    assert sum(n for _, n in large.most_common(3)) > 700
    pairs = defaultdict(set)
    for r in rows:
        pairs[r.text_crc32].add(r.shard)
    assert sum(len(s) > 1 for s in pairs.values()) < 100


def test_few_or_no_documents_still_get_slots(spark):
    assert sharding.sharded_documents(shard_table(spark, [(1, "a")]).limit(0)).collect() == []
    rows = sharding.sharded_documents(shard_table(spark, [(1, "a"), (2, "a"), (3, None)])).collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3]


def test_documents_linked_through_several_hubs_move_together(spark):
    """A chain of overlapping hubs: most of its documents end next to their neighbours."""
    nodes = spark.range(4000).select(F.col("id").alias("node"), F.lit(10).cast("long").alias("size"))
    links = nodes.where("node < 800").select("node", F.explode(F.array(F.floor(F.col("node") / 10), F.floor((F.col("node") + 5) / 10) + 10_000)).alias("hub"))
    shard = {r.node: r.shard for r in sharding.assign_shards(nodes, links).collect()}
    assert sum(shard[k] == shard[k + 1] for k in range(799)) > 500
