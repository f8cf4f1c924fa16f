"""Secrets in texts: fixed patterns, and literals that source code or settings assign to sensitive names."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "literal")

# Tokens of source code and settings.  Sign tokens take in the bare value that follows.  An apostrophe inside a word
# opens no string, and an escaped quote none either; so every character is read a fixed number of times.
_TOKEN = re.compile(
    r"""\\.|\"{3}(?P<triple>(?:[^"\\]|\\.|"(?!""))*+)"{3}|'{3}(?P<triple1>(?:[^'\\]|\\.|'(?!''))*+)'{3}"""
    r"""|"(?P<double>(?:[^"\\\n]|\\.)*+)"|(?<!\w)'(?P<single>(?:[^'\\\n]|\\.)*+)'|(?P<name>[\w.$-]++)"""
    r"""|(?:==+|=~|!=|<=|>=|->|::+|:/)|(?P<sign>:=|=>|[=:])[^\S\n]*+(?P<bare>[\w+/.~-][\w+/.=~-]*+)?+"""
    r"""|(?P<open>[\[<])|(?P<close>[\]>])|(?P<part>[,;{}])|(?P<line>\n)""",
    re.S,
)
_TYPE_WORDS = frozenset("string str text bytes".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")
# How much a word in a name hints at a secret.
_SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "private": 0.6, "auth": 0.5, "bearer": 0.7, "signing": 0.5, "encryption": 0.5, "access": 0.4, "api": 0.4, "key": 0.5,
}
_PLACEHOLDERS = re.compile(r"(?i)(x+|\*+|\.+|none|null|true|false|changeme|example|placeholder|your[\w-]*|todo|env|undefined|string|str)\Z")
# Words of messages to a person, which tell them from passphrases.
_MESSAGES = re.compile(r"(?i)\b(?:an?|the|is|are|was|must|should|please|enter|your|invalid|wrong|not|no|to|for|of|or|and|with)\b")
LEAST_SCORE = 1.0


def name_score(name: str) -> float:
    """How sensitive a target name is: the sum of what its words hint at, 1 for a clear case."""
    return sum(_SENSITIVE.get(w.lower(), 0.0) for w in _WORDS.findall(name))


def literal_score(value: str) -> float:
    """How much a literal looks like a secret, from 0 to 1: long, mixed and not a placeholder or a message."""
    if len(value) < 8 or _PLACEHOLDERS.match(value) or (" " in value and _MESSAGES.search(value)) or value.isspace():
        return 0.0
    entropy = -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4 * (0.5 + 0.25 * kinds))


def assignments(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """Names with the spans of the literals that they get: (name, start, end, whether it is quoted), in text order.

    Understands settings (``name: value``, ``"name": "value"``), assignments with and without a type, and subscripts
    (``settings["name"] = "value"``).  What a comment holds is read like code.
    """
    last = before = typed = target = None
    waiting: tuple[str, int, int, bool] | None = None  # a bare value after a colon, unless it turns out to be a type
    depth = 0
    for token in _TOKEN.finditer(text):
        kind = token.lastgroup
        if kind in ("double", "single", "triple", "triple1"):
            if target is not None:
                yield target, *token.span(kind), True
                last = before = typed = target = waiting = None
            else:
                before, last = last, token[kind]
        elif kind == "name":
            if target is not None and waiting is None:  # on the next line, only a quoted value belongs to the sign
                target = None
            before, last = last, token["name"]
        elif token["sign"]:
            colon = token["sign"] == ":"
            name = last if colon or typed is None else typed
            if not colon and typed is None and last in _TYPE_WORDS and before is not None:
                name = before
            if name is None or (colon and waiting):
                continue
            target, waiting, typed = name, None, name if colon else None
            if token["bare"] is not None:
                found = (name, *token.span("bare"), False)
                if text[token.end() : token.end() + 1] in ("'", '"'):  # a prefix of the string that follows
                    continue
                if colon:
                    waiting, target = found, None
                else:
                    yield found
                    last = before = target = None
        elif kind == "open":
            depth += 1
        elif kind == "close":
            depth = max(0, depth - 1)
        elif kind == "line" or (kind == "part" and not depth):
            if waiting:
                yield waiting
            waiting = typed = None
            depth = 0
            if kind == "line":
                last = before = None
    if waiting:
        yield waiting


def assigned_secrets(text: str) -> list[tuple[int, int]]:
    """Spans of literals that end up in a sensitive name, directly or through other names."""
    if "=" not in text and ":" not in text:
        return []
    literals: dict[str, tuple[int, int, bool]] = {}
    found = set()
    for name, start, end, quoted in assignments(text):
        if not quoted and text[start:end] in literals:  # a constant that an earlier line defines
            start, end, quoted = literals[text[start:end]]
        literals[name] = start, end, quoted
        sensitive = name_score(name)
        if sensitive and sensitive * literal_score(text[start:end]) + min(sensitive, 1.0) / 2 >= LEAST_SCORE:
            found.add((start, end))
    return sorted(found)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then in the order of KINDS.

    A ``literal`` is only added where none of the patterns has found something.
    """
    text = text or ""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text) if m.end() - m.start() >= 24]
    known = sorted((start, end) for _, start, end in spans)
    starts, ends = [start for start, _ in known], [0, *accumulate((end for _, end in known), max)]
    spans += [("literal", a, b) for a, b in assigned_secrets(text) if ends[bisect_left(starts, b)] <= a]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text, one row per row of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 (a checksum of the spans found by pattern), spans (all of
    them, as kind:start:end) and n_literal.  Null counts as an empty text, which has none.  An empty table gives no row, and
    other columns are left out whatever their names.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_secrets(t.as_py()) for t in batch.column("text")]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
            sums = [sha256(joined([s for s in spans if s[0] != "literal"]).encode()).hexdigest() for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts[:3], pa.array(sums, pa.string()), pa.array(map(joined, found), pa.string()), counts[3]],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        each, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_literal long"
    )
