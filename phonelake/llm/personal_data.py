"""Personal data: exact patterns, extended by a skip-chain conditional random field.

Patterns find emails, IP addresses, payment cards and phone numbers. The field then labels every whole
value: a number of 7 digits or more with its separators, or a word with an ``@``. Neighbours share a chain
potential, and values written again elsewhere in the document, a phone number also in its shorter
national or local form, share a skip potential, so that loopy message passing gives all mentions of
one thing the same label. Other potentials are estimated from how the patterns label the whole corpus.
Values that it labels but no pattern covered are added as spans of their own.

Null and empty texts have no spans. Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from itertools import chain as chain_iterables

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")
_LABELS = len(KINDS) + 1  # 0: not personal
_ROUNDS, _SURE = 8, 0.95
#: Log counts of any corpus sum to less than the first, and all of them to less than the second.
_AGREEMENT, _HELD = 200.0, 1000.0
_BUCKETS = 4096
#: Digits of a value that can be recognised when it is written again.
MIN_DIGITS, MAX_DIGITS = 7, 19

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_ATOM = re.compile(r"[0-9]+")
_GAP = re.compile(r"[\x20().\-/]{1,3}")
_LAST_WORD = re.compile(r"(\S+)\s*\Z")
_HINT = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches without retrying every letter before an ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            done = found.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind's number, start, end) of all pattern matches, by kind and then start."""
    spans = [(0, *s) for s in _emails(text)]
    if not _HINT.search(text):
        return spans
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := digits(m)) <= 19 and _luhn(d)]
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return spans


def phone_forms(text: str) -> set[str]:
    """The digits of a phone number as it may be written again: whole, or without country and area code."""
    atoms = _ATOM.findall(text)
    digits = "".join(atoms)
    cuts = {0, 1, 2, 3, *np.cumsum([len(x) for x in atoms]).tolist()}
    short = {digits[k:] for k in cuts if len(digits) - k >= MIN_DIGITS}
    return short | {"0" + x for x in short if x != digits}


def _numbers(text: str, known: dict[str, int]) -> Iterator[tuple[int, int, str]]:
    """(start, end, digits) of whole numbers: known values wherever they stand, else all that separators join."""
    run: list[re.Match] = []

    def values() -> Iterator[tuple[int, int, str]]:
        lo, found = 0, False
        while known and lo < len(run):
            digits, best = "", None
            for hi in range(lo, len(run)):
                digits += run[hi][0]
                if len(digits) > MAX_DIGITS:
                    break
                best = (run[lo].start(), run[hi].end(), digits, hi) if digits in known else best
            if best:
                found = True
                yield best[:3]
            lo = best[3] + 1 if best else lo + 1
        if not found and MIN_DIGITS <= sum(m.end() - m.start() for m in run) <= MAX_DIGITS:
            yield run[0].start(), run[-1].end(), "".join(m[0] for m in run)

    for m in _ATOM.finditer(text):
        if run and not _GAP.fullmatch(text, run[-1].end(), m.start()):
            yield from values()
            run = []
        run.append(m)
    yield from values()


class Mentions:
    """Values that may be personal data in a batch of texts, and the edges between them."""

    def __init__(self, texts: list[str | None]):
        self.spans: list[list[tuple[int, int, int]]] = []
        self.at: list[tuple[int, int, int]] = []  # row, start, end
        labels, features, chain, skip = [], [], [], []
        for row, text in enumerate(texts):
            found = pattern_spans(text) if text and _HINT.search(text) else []
            self.spans.append(found)
            if not text or not _HINT.search(text):
                continue
            known: dict[str, int] = {}  # how a value may be written, and the pattern's span that says so
            for n, (kind, a, b) in enumerate(found):
                same = phone_forms(text[a:b]) if KINDS[kind] == "phone" else {re.sub("[^0-9]", "", text[a:b])} if KINDS[kind] == "card" else ()
                known |= dict.fromkeys(same - known.keys() if same else (), n)
            values = [(a, b, k + 1, n) for n, (k, a, b) in enumerate(found)]
            cover = sorted((a, b) for _, a, b in found)
            starts = [a for a, _ in cover]
            reach = list(accumulate((b for _, b in cover), max))
            words = ((m.start(), m.end(), m[0].lower()) for m in _WORD.finditer(text) if "@" in m[0]) if "@" in text else ()
            for a, b, same in chain_iterables(_numbers(text, known), words):
                near = bisect_left(starts, b)
                whole = not (a and text[a - 1].isalnum() or text[b : b + 1].isalnum())
                if whole and not (near and reach[near - 1] > a):
                    values.append((a, b, 0, same))
            mentions: dict[int | str, int] = {}
            first = len(self.at)
            for a, b, label, same in sorted(values, key=lambda v: v[:3]):
                node = len(self.at)
                shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", text[a:b]))
                before = _LAST_WORD.search(text, max(0, a - 40), a)
                features.append([zlib.crc32(x.encode("utf-8", "replace")) % _BUCKETS for x in (shape, before[1].lower() if before else "")])
                if node > first:
                    chain.append((node - 1, node))
                labels.append(label)
                self.at.append((row, a, b))
                if label:
                    mentions[same] = node
            for node in range(first, len(self.at)):
                if not labels[node]:
                    _, a, b = self.at[node]
                    same = text[a:b].lower() if "@" in text[a:b] else re.sub("[^0-9]", "", text[a:b])
                    hub = mentions.setdefault(known.get(same, same), node)
                    if hub != node:
                        skip.append((hub, node))
        self.labels = np.array(labels, np.int64)
        self.features = np.array(features, np.int64).reshape(-1, 2)
        self.edges = [np.array(e, np.int64).reshape(-1, 2) for e in (chain, skip)]

    def counts(self) -> Counter:
        """How often labels occur with features (tables 0 and 1) and with neighbours' labels (2).

        Unlabelled values that repeat a labelled one are no evidence against it and are left out.
        """
        found: Counter = Counter()
        chain, skip = self.edges
        counted = np.ones(len(self.labels), bool)
        counted[skip[self.labels[skip[:, 0]] > 0, 1]] = False
        counted |= self.labels > 0
        for k in range(2):
            found.update((k, int(v), int(y)) for v, y in zip(self.features[counted, k], self.labels[counted]))
        found.update((2, int(a), int(b)) for a, b in self.labels[chain[counted[chain].all(1)]])
        return found


class SkipChainField:
    """Log potentials of labels with features, chain neighbours and repeated values.

    Patterns leave the very mentions unlabelled that the field is to find, so the agreement of
    repeated values is a constant instead of a count, and labels given by a pattern are held. Both
    outweigh all other evidence: a value that repeats a labelled one takes its label, however common
    its shape is among other values.
    """

    def __init__(self, counts: dict[tuple[int, int, int], int]):
        seen = [np.zeros((_BUCKETS, _LABELS)), np.zeros((_BUCKETS, _LABELS)), np.zeros((_LABELS, _LABELS))]
        for (table, a, b), n in counts.items():
            seen[table][a, b] += n
        prior = seen[0].sum(0) + 1
        self.prior = np.log(prior / prior.sum())
        smooth = prior / prior.sum()
        self.nodes = [np.log((t + smooth) / (t.sum(1, keepdims=True) + 1)) - self.prior for t in seen[:2]]
        both = seen[2] + seen[2].T + np.outer(smooth, smooth) + 0.1 * np.eye(_LABELS)
        share = both / both.sum()
        chain = np.log(share) - np.log(share.sum(1))[:, None] - np.log(share.sum(0))[None]
        self.edges = [chain, _AGREEMENT * np.eye(_LABELS)]

    def beliefs(self, m: Mentions) -> np.ndarray:
        """Label probabilities of every value after loopy message passing."""
        own = self.prior + self.nodes[0][m.features[:, 0]] + 0.5 * self.nodes[1][m.features[:, 1]]
        given = np.flatnonzero(m.labels)
        own[given, m.labels[given]] += _HELD
        pairs = np.concatenate([e for e in m.edges] + [e[:, ::-1] for e in m.edges])
        if len(pairs):
            sizes = [len(e) for e in m.edges]
            potential = np.concatenate([np.broadcast_to(p, (n, _LABELS, _LABELS)) for p, n in zip(self.edges * 2, sizes * 2)])
            opposite = np.roll(np.arange(len(pairs)), len(pairs) // 2)
            message = np.zeros((len(pairs), _LABELS))
            for _ in range(_ROUNDS):
                total = own + self._gather(message, pairs[:, 1], len(own))
                sent = (total[pairs[:, 0]] - message[opposite])[:, :, None] + potential
                top = sent.max(1, keepdims=True)
                new = np.log(np.exp(sent - top).sum(1)) + top[:, 0]
                message = 0.5 * message + 0.5 * (new - new.max(1, keepdims=True))
            own = own + self._gather(message, pairs[:, 1], len(own))
        odds = np.exp(own - own.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)

    @staticmethod
    def _gather(message: np.ndarray, to: np.ndarray, n: int) -> np.ndarray:
        return np.column_stack([np.bincount(to, message[:, k], n) for k in range(_LABELS)])

    def added_spans(self, texts: list[str | None], m: Mentions) -> list[list[tuple[int, int, int]]]:
        """Per text, values with a sure label that no pattern covers."""
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        if not len(m.labels):
            return out
        belief = self.beliefs(m)
        label = np.where((belief.max(1) >= _SURE) & (m.labels == 0), belief.argmax(1), 0)
        for node in np.flatnonzero(label).tolist():
            row, start, end = m.at[node]
            out[row].append((int(label[node]) - 1, start, end))
        return out


def fit_field(docs: DataFrame, text: str = "text") -> SkipChainField:
    """Estimate the potentials from the pattern labels of all documents.

    Only label counts are collected: at most ``2 * 4096 * 5 + 25`` of them at any input size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            total.update(Mentions(batch.column(0).to_pylist()).counts())
        keys = [list(c) for c in zip(*total)] or [[], [], []]
        columns = [pa.array(c, pa.int32()) for c in keys] + [pa.array(list(total.values()), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["potential", "value", "label", "n"])

    counts = docs.select(text).mapInArrow(count, "potential int, value int, label int, n long")
    rows = counts.groupBy("potential", "value", "label").agg(F.sum("n").alias("n")).collect()
    return SkipChainField({(r[0], r[1], r[2]): r[3] for r in rows})


def find_personal_data(docs: DataFrame, field: SkipChainField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: pattern spans per kind, their digest, and all spans with the field's."""
    names = [f"n_{k}" for k in KINDS]
    schema = T.StructType(
        [docs.schema[key], *(T.StructField(n, T.LongType()) for n in names), T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())]
    )
    join = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            m = Mentions(texts)
            more = field.added_spans(texts, m)
            counts = [[sum(s[0] == k for s in spans) for spans in m.spans] for k in range(len(KINDS))]
            digests = [hashlib.sha256(join(s).encode()).hexdigest() for s in m.spans]
            everything = [join([*s, *x]) for s, x in zip(m.spans, more)]
            columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(digests, pa.string()), pa.array(everything, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(key, text).mapInArrow(find, schema)
