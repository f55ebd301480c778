"""The ready-made jobs over a whole folder with odd rows, against plain Python."""

import hashlib
import math
import os
import re
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from phonelake.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_key(df, texts):
    rows = df.collect()
    assert len(rows) == len(texts)
    found = {r[0]: r for r in rows}
    assert found.keys() == texts.keys()
    return found


def in_fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds == 2


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def fingerprint(text):
    words = WORD.findall(text.translate(LOWER))
    if not words:
        return 0
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))]
    hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
    return sum(1 << bit for bit in range(64) if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes))


def test_near_duplicate_groups(spark, folder, texts):
    keys = sorted(texts)
    prints = np.array([fingerprint(texts[k]) for k in keys], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    root = np.arange(len(keys))
    while True:
        least = np.where(near, root, len(keys)).min(axis=1)
        if (least == root).all():
            break
        root = least
    rows = by_key(jobs.near_duplicate_groups(spark, folder), texts)
    for at, k in enumerate(keys):
        assert (rows[k].fingerprint, rows[k].component_id) == (f"{int(prints[at]):016x}", keys[root[at]])


def test_log_probabilities(spark, folder, texts):
    tokens = {k: [*WORD.findall(t.translate(LOWER)), None] for k, t in texts.items()}
    count = Counter(w for k, t in tokens.items() if not in_fold(k, 7) for w in t)
    total = sum(count.values())
    rows = by_key(jobs.document_log_probabilities(spark, folder), texts)
    for k, t in tokens.items():
        assert (rows[k].held_out, rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (in_fold(k, 7), len(t), sum(w in count for w in t), total)
        assert rows[k].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in t))
    held_out = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_secret_spans(spark, folder, texts):
    rules = {
        "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    rows, kinds = by_key(jobs.secret_spans(spark, folder), texts), list(rules)
    for k, text in texts.items():
        spans = [(kind, m.start(), m.end()) for kind, (p, group, least) in rules.items() for m in re.finditer(p, text) if len(m[group]) >= least]
        spans.sort(key=lambda s: (s[1], kinds.index(s[0])))
        counts = Counter(s[0] for s in spans)
        assert (rows[k].n_assign, rows[k].n_access, rows[k].n_hex) == tuple(counts[kind] for kind in kinds)
        assert rows[k].base_sha256 == digest(spans)
        assert {f"{a}:{b}:{c}" for a, b, c in spans} <= set(rows[k].spans.split(","))


def passes_luhn(digits):
    return sum(int(d) if at % 2 == 0 else sum(divmod(2 * int(d), 10)) for at, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data_spans(spark, folder, texts):
    digits = lambda match: re.sub("[^0-9]", "", match)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    rows = by_key(jobs.personal_data_spans(spark, folder), texts)
    for k, text in texts.items():
        spans = [(kind, m.start(), m.end()) for kind, (p, holds) in rules.items() for m in re.finditer(p, text) if holds(m[0])]
        counts = Counter(s[0] for s in spans)
        assert (rows[k].n_email, rows[k].n_ip, rows[k].n_card, rows[k].n_phone) == tuple(counts[kind] for kind in rules)
        assert rows[k].base_sha256 == digest(spans)
        assert {f"{a}:{b}:{c}" for a, b, c in spans} <= set(rows[k].spans.split(","))


def test_quality(spark, folder, texts):
    rows = by_key(jobs.document_quality(spark, folder), texts)
    for k, row in rows.items():
        assert 0 <= row.score <= 1 and (row.held_out, row.predicted) == (in_fold(k, 4), int(row.score >= 0.7))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    good, bad = ([r.score for k, r in rows.items() if r.held_out and texts[k] and labels.get(k) == label] for label in (1, 0))
    assert np.mean([a > b for a in good for b in bad]) > 0.9


def test_passages_removed(spark, folder, texts):
    rows, seen = by_key(jobs.passages_removed(spark, folder), texts), set()
    for k in sorted(texts):
        words = WORD.findall(texts[k])
        windows = [hashlib.md5(" ".join(words[at : at + 50]).encode()).digest() for at in range(len(words) - 49)]
        gone = {at + d for at, w in enumerate(windows) if w in seen for d in range(50)}
        seen.update(windows)
        kept = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert tuple(rows[k])[1:4] == (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())


def test_embedding_neighbours(spark, folder):
    vectors = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all() and np.any(r.embedding):
            vectors[r.vec_id] = np.array(r.embedding, float)
    found = defaultdict(list)
    for r in jobs.embedding_neighbours(spark, folder).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.rank == len(found[r.query_id]) and r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id], rel=1e-12)
    assert found.keys() == {k for k in vectors if k % 20 == 0}
    best = {q: sorted((k for k in vectors if k != q), key=lambda k: (-(vectors[q] @ vectors[k]), k))[:20] for q in found}
    assert all(len(f) == 20 for f in found.values())
    assert np.mean([len(set(found[q]) & set(best[q])) / 20 for q in found]) > 0.95


def test_benchmark_leaks(spark, folder, texts):
    words = {k: WORD.findall(t.translate(LOWER)) for k, t in texts.items()}
    items = {r.item_id: WORD.findall(r.text.translate(LOWER)) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    found = {(r.doc_id, r.item_id): r for r in jobs.benchmark_leaks(spark, folder).collect()}
    for (doc, item), r in found.items():
        pairs = zip(words[doc][r.doc_word : r.doc_word + r.words], items[item][r.item_word : r.item_word + r.words], strict=True)
        assert r.matches == sum(a == b for a, b in pairs) >= max(12, 0.8 * r.words)
    padded = {k: f" {' '.join(w)} " for k, w in words.items()}
    whole = {(d, i) for i, item in items.items() for d, text in padded.items() if f" {' '.join(item)} " in text}
    assert whole and whole <= found.keys()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary")
def test_pieces_give_back_every_text(spark, folder, texts):
    rows = by_key(jobs.document_pieces(spark, folder), texts)
    assert all(r.round_trip for r in rows.values())
