"""Secret scan: all rules compiled into one minimal automaton that reads each byte once.

Every rule's regex becomes a nondeterministic automaton; subset construction over all rules
together gives one deterministic automaton, which is minimised and stored as a transition array.
Threads of a rule are kept in order of their start, so the automaton itself finds leftmost
matches that do not overlap. A rule must keep matching until its match ends (as patterns that
finish in a run of characters do); other rules are refused when compiled. What follows a match and
belongs to the secret, such as the key under its first line, is added by the rule's ``rest``.

Null and empty texts have no spans. Offsets are code points, the end exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Rule:
    """``min_tail``: characters from the first one that completes the pattern to the match's end.

    ``rest``: regex for what else belongs to the secret, from the match's end on.
    """

    kind: str
    pattern: str
    min_tail: int = 1
    rest: bytes = b""


#: A key up to its END line. Without one, header lines and whole runs of base64, however the lines
#: are quoted or escaped, and a shorter run that fills the last line.
_KEY = (
    rb"(?:[^-]|-(?!----))*+-----END[A-Z ]*-*"
    rb"|(?:\s*[A-Za-z-]+: [^\n]*\n)*+(?:(?:[\s\"',;>|#]|\\[nrt])*+[A-Za-z0-9+/=]{24,}+)*+"
    rb"(?:(?:[\s\"',;>|#]|\\[nrt])*+[A-Za-z0-9+/=]++(?=[\"',;]*[ \t\r]*(?:\n|\Z)))?"
)


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 14),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("hosting", r"gh[opsu]_[A-Za-z0-9]+", 36),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY(\x20BLOCK)?-+", 5, _KEY),
)
BASE_KINDS = ("assign", "access", "hex")


class _Regex:
    """Parser for literals, classes, groups, ``|``, ``?``, ``*``, ``+``, ``{m}`` and ``{m,}``."""

    def __init__(self, pattern: str):
        self.p, self.i, self.fold = pattern, 0, False
        self.tree = self.either()
        if self.i != len(pattern):
            raise ValueError(f"unexpected {pattern[self.i]!r} at {self.i} in {pattern!r}")

    def peek(self) -> str:
        return self.p[self.i] if self.i < len(self.p) else ""

    def either(self):
        options = [self.sequence()]
        while self.peek() == "|":
            self.i += 1
            options.append(self.sequence())
        return ("or", options) if len(options) > 1 else options[0]

    def sequence(self):
        items = []
        while self.peek() not in ("", "|", ")"):
            item = self.item()
            while self.peek() and self.peek() in "?*+{":
                sign = self.peek()
                self.i += 1
                low, high = {"?": (0, 1), "*": (0, None), "+": (1, None), "{": (0, 0)}[sign]
                if sign == "{":
                    end = self.p.index("}", self.i)
                    first, comma, _ = self.p[self.i : end].partition(",")
                    low, high, self.i = int(first), None if comma else int(first), end + 1
                item = ("repeat", item, low, high)
            items.append(item)
        return ("then", items)

    def byte(self) -> int:
        c = self.p[self.i]
        self.i += 1
        if c == "\\":
            c = self.p[self.i]
            self.i += 1
            if c == "x":
                self.i += 2
                return int(self.p[self.i - 2 : self.i], 16)
        return ord(c)

    def item(self):
        if self.peek() == "(":
            before, self.i = self.fold, self.i + 1
            if self.p.startswith("?i:", self.i):
                self.fold, self.i = True, self.i + 3
            inner = self.either()
            self.fold, self.i = before, self.i + 1
            return inner
        if self.peek() != "[":
            return self.bytes({self.byte()})
        self.i += 1
        found = set()
        while self.peek() != "]":
            low = high = self.byte()
            if self.peek() == "-" and self.p[self.i + 1] != "]":
                self.i += 1
                high = self.byte()
            found |= set(range(low, high + 1))
        self.i += 1
        return self.bytes(found)

    def bytes(self, found: set[int]):
        if self.fold:
            found = {x for b in found for x in (*chr(b).lower().encode(), *chr(b).upper().encode())}
        return ("bytes", frozenset(found))


class _Threads:
    """Nondeterministic automaton of one pattern; state 1 accepts."""

    def __init__(self, tree):
        self.free: list[set[int]] = [set(), set()]
        self.moves: list[tuple[frozenset[int], int] | None] = [None, None]
        self.add(tree, 0, 1)
        self.begin = self.reach({0})

    def new(self) -> int:
        self.free.append(set())
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, tree, start: int, end: int) -> None:
        kind, body, *more = tree
        if kind == "bytes":
            at = self.new()
            self.free[start].add(at)
            self.moves[at] = (body, end)
        elif kind == "or":
            for option in body:
                self.add(option, start, end)
        elif kind == "then":
            for part in body:
                after = self.new()
                self.add(part, start, after)
                start = after
            self.free[start].add(end)
        else:
            low, high = more
            for k in range(low if high is None else high):
                after = self.new()
                self.add(body, start, after)
                if k >= low:
                    self.free[start].add(end)
                start = after
            if high is None:
                loop = self.new()
                self.free[start].add(loop)
                self.add(body, loop, loop)
                start = loop
            self.free[start].add(end)

    def reach(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()] - found:
                found.add(x)
                todo.append(x)
        return frozenset(found)

    @lru_cache(maxsize=None)
    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        return self.reach({m[1] for s in states if (m := self.moves[s]) and byte in m[0]})

    def advance(self, groups: tuple, byte: int) -> tuple[tuple, int]:
        """Groups of threads by start, oldest first, after one byte; 1: match begun, 2: ended."""
        matched = bool(groups) and 1 in groups[-1]
        out, seen = [], frozenset()
        for group in groups:
            moved = self.step(group, byte) - seen
            if moved:
                out.append(moved)
                seen |= moved
                if 1 in moved:
                    break
        goes_on = bool(out) and 1 in out[-1]
        if matched and out and not goes_on:
            raise ValueError("a rule's match must not pause before it ends")
        if not goes_on:
            fresh = self.step(self.begin, byte) - seen
            if fresh:
                out.append(fresh)
        now = bool(out) and 1 in out[-1]
        if now and len(out) > 1:
            raise ValueError("a rule's earlier start must not be open when a later one matches")
        ended = matched and not goes_on
        return tuple(out), (now and (ended or not matched)) | ended << 1


def _reverse(tree):
    kind, body, *more = tree
    if kind == "bytes":
        return tree
    if kind == "repeat":
        return (kind, _reverse(body), *more)
    return (kind, [_reverse(x) for x in (body if kind == "or" else body[::-1])])


class Automaton:
    """One transition array for all rules, and per event which rules begin or end a match.

    Bytes that no rule tells apart share a column of the array.
    """

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        trees = [_Regex(r.pattern).tree for r in rules]
        threads = [_Threads(t) for t in trees]
        self.back = [_Threads(_reverse(t)) for t in trees]
        sets = [m[0] for t in threads for m in t.moves if m]
        classes: dict[tuple, int] = {}
        of_byte = [classes.setdefault(tuple(b in s for s in sets), len(classes)) for b in range(256)]
        sample = [of_byte.index(k) for k in range(len(classes))]

        first = ((),) * len(rules)
        number, todo, rows, signs = {first: 0}, [first], [], []
        for state in todo:
            row, sign = [], []
            for byte in sample:
                parts = [t.advance(g, byte) for t, g in zip(threads, state)]
                after = tuple(p[0] for p in parts)
                if after not in number:
                    number[after] = len(number)
                    todo.append(after)
                row.append(number[after])
                sign.append(sum(p[1] << 2 * k for k, p in enumerate(parts)))
            rows.append(row)
            signs.append(sign)
        open_rules = [sum((bool(g) and 1 in g[-1]) << k for k, g in enumerate(s)) for s in todo]
        moves, events = np.array(rows), np.array(signs)

        _, block = np.unique(np.column_stack([events, open_rules]), axis=0, return_inverse=True)
        while True:  # states stay together while they lead to the same blocks
            _, finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)
            if finer.max() == block.max():
                break
            block = finer
        keep = np.unique(block, return_index=True)[1]
        moves, events = block[moves[keep]], events[keep]
        self.classes, self.width = bytes(of_byte), len(sample)
        self.open_rules = [open_rules[k] for k in keep]
        self.start = int(block[0]) * self.width
        self.happens: list[tuple[int, int]] = []
        known: dict[tuple[int, int], int] = {}
        self.table: list[int] = []
        shared = [k * self.width for k in range(len(moves))]  # one object per state keeps the table in cache
        for state, event in zip(moves.ravel().tolist(), events.ravel().tolist()):
            to = shared[state]
            if event:
                if (to, event) not in known:
                    known[to, event] = len(self.happens)
                    self.happens.append((to, event))
                to = ~known[to, event]
            self.table.append(to)

    def _start_of(self, rule: int, data: bytes, last: int, least: int) -> int:
        """Leftmost start, not before ``least``, of the match first completed at byte ``last``."""
        threads, start = self.back[rule], last
        states = threads.begin
        for at in range(last, least - 1, -1):
            states = threads.step(states, data[at])
            if not states:
                break
            if 1 in states:
                start = at
        return start

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every match, in bytes, sorted."""
        table, happens, state = self.table, self.happens, self.start
        begun, done, found = [0] * len(self.rules), [0] * len(self.rules), []

        def end(rule: int, at: int) -> None:
            if at - begun[rule] >= self.rules[rule].min_tail:
                found.append((self._start_of(rule, data, begun[rule], done[rule]), rule, at))
            done[rule] = at

        for at, byte_class in enumerate(data.translate(self.classes)):
            state = table[state + byte_class]
            if state < 0:
                state, event = happens[~state]
                for rule in range(len(begun)):
                    sign = event >> 2 * rule & 3
                    if sign & 2:
                        end(rule, at)
                    if sign & 1:
                        begun[rule] = at
        for rule in range(len(begun)):
            if self.open_rules[state // self.width] >> rule & 1:
                end(rule, len(data))
        return sorted(found)


@lru_cache(maxsize=4)
def automaton(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """The compiled automaton, built once per process."""
    return Automaton(rules)


def find_secrets(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then in the rules' order."""
    data = (text or "").encode("utf-8", "surrogatepass")
    spans = [(a, r, re.compile(rules[r].rest).match(data, b).end()) for a, r, b in automaton(rules).scan(data)]
    if spans and len(data) != len(text):
        points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        place = lambda at: int(points[at - 1]) if at else 0
        spans = [(place(a), r, place(b)) for a, r, b in spans]
    return [(rules[r].kind, a, b) for a, r, b in spans]


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, spans per base kind, their digest, and all spans."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for value in batch.column(1):
                spans = find_secrets(value.as_py())
                base = [s for s in spans if s[0] in BASE_KINDS]
                joined = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
                out.append(
                    {f"n_{kind}": sum(s[0] == kind for s in base) for kind in BASE_KINDS}
                    | {
                        "base_sha256": hashlib.sha256(joined.encode()).hexdigest(),
                        "spans": ",".join(f"{k}:{a}:{b}" for k, a, b in spans),
                    }
                )
            made = pa.Table.from_pylist(out, schema=_COLUMNS).add_column(0, key, batch.column(0))
            yield from made.combine_chunks().to_batches()

    fields = [docs.schema[key], *(T.StructField(f"n_{k}", T.LongType()) for k in BASE_KINDS)]
    schema = T.StructType([*fields, T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType())])
    return docs.select(key, text).mapInArrow(scan, schema)


_COLUMNS = pa.schema([*((f"n_{k}", pa.int64()) for k in BASE_KINDS), ("base_sha256", pa.string()), ("spans", pa.string())])


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by its kind in angle brackets; overlaps as one."""
    if not text:
        return text
    out, at = [], 0
    for kind, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with secrets redacted in ``text``; nulls stay null."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            values = pa.array([redact(v.as_py()) for v in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), values)

    return docs.mapInArrow(clean, docs.schema)
