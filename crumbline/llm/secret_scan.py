"""Secrets in texts: literals that source code or configuration assigns to names like ``password``.

A text is lexed into assignments: a name, a sign such as ``=`` or ``:``, and
literals or other names joined by ``+``.  Names stand for what was assigned to
them before, so a key that reaches ``password`` through other names is found
where it is written.  A literal's score is how sensitive the names are that it
reaches, times how much it looks like a secret rather than a word.

Beside these, values with a fixed form count wherever they stand: values after
a label such as ``token:``, access key ids, and long hexadecimal numbers.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of findings, in the order of those that start together.
KINDS = ("assign", "access", "hex", "literal")
FIXED_KINDS = KINDS[:3]

_LABELLED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
MIN_LABELLED = 8
# Runs that are shorter can't hold a match further on, so the least length may stand in the pattern.
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")

_PART = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|\$\{[\w.-]++\}|[^\s"'`<>;,(){}\[\]?&]++"""
_ASSIGNMENT = re.compile(
    r"""(?<![\w$.-])-{0,2}["']?([A-Za-z_$][\w$.-]*+)["']?[ \t]*+"""
    r"""(?::[ \t]*+[\w.\[\]]++[ \t]*+=(?!=)|:=|=>|=(?!=)|:)[ \t]*+"""
    rf"""((?:{_PART})(?:[ \t]++\+[ \t]++(?:{_PART}))*+)"""
)
_PARTS = re.compile(_PART)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# How sensitive a name is by its words, in lower case.
SENSITIVE_WORDS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "apikey": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "private": 0.8, "auth": 0.7, "key": 0.6, "salt": 0.5, "signature": 0.5,
}
PLACEHOLDERS = ("changeme", "example", "placeholder", "redacted", "your", "none", "null", "true", "false", "xxx", "***", "...")
MIN_SCORE = 0.4
FULL_BITS = 48  # a literal of so much information counts in full


class Finding(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text; ``name`` is what the literal is assigned to."""

    kind: str
    start: int
    end: int
    name: str | None
    score: float


def name_sensitivity(name: str) -> float:
    """The weight of the most sensitive word of a name in any of the usual spellings."""
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    return max((SENSITIVE_WORDS.get(word, 0.0) for word in words), default=0.0)


def literal_strength(literal: str, quoted: bool) -> float:
    """From 0 to 1, how much a literal looks like a secret: by its information, less for plain words, none for placeholders."""
    if any(word in literal.lower() for word in PLACEHOLDERS):
        return 0.0
    n = len(literal)
    bits = -sum(count * math.log2(count / n) for count in Counter(literal).values())
    plain = " " in literal or (literal.isalpha() and not quoted)
    return min(1.0, bits / FULL_BITS) * (0.3 if plain else 1.0)


class _Value:
    """What an assignment gives to its name: a literal of the text, or other values."""

    __slots__ = ("literal", "parts", "weight")

    def __init__(self, literal: tuple[int, int, bool] | None = None, parts: tuple[_Value, ...] = ()) -> None:
        self.literal, self.parts, self.weight = literal, parts, 0.0


def assigned_secrets(text: str) -> Iterator[Finding]:
    """Literals that reach a sensitive name, each once, with the most sensitive name it reaches."""
    constants: dict[str, _Value] = {}
    found: dict[tuple[int, int], Finding] = {}
    for assignment in _ASSIGNMENT.finditer(text):
        name, parts = assignment[1], []
        for part in _PARTS.finditer(text, *assignment.span(2)):
            start, end = part.span()
            if text[start] in "\"'":
                parts.append(_Value((start + 1, end - 1, True)))
            elif part[0] != "+":
                parts.append(constants.get(part[0].strip("${}")) or _Value((start, end, False)))
        value = constants[name] = parts[0] if len(parts) == 1 else _Value(parts=tuple(parts))
        weight, reached = name_sensitivity(name), [value]
        while reached:  # a value is entered again only for a more sensitive name
            value = reached.pop()
            if weight <= value.weight:
                continue
            value.weight = weight
            reached.extend(value.parts)
            if value.literal:
                start, end, quoted = value.literal
                score = weight * literal_strength(text[start:end], quoted)
                if score >= MIN_SCORE:
                    found[start, end] = Finding("literal", start, end, name, score)
    yield from found.values()


def find_secrets(text: str | None) -> list[Finding]:
    """All findings of a whole text by ``start`` and kind; a null text has none."""
    text, found = text or "", []
    if "=" in text or ":" in text:
        for match in _LABELLED.finditer(text):
            if len(match[2]) >= MIN_LABELLED:
                found.append(Finding("assign", *match.span(), match[1], name_sensitivity(match[1])))
        found += assigned_secrets(text)
    found += [Finding("access", *match.span(), None, 1.0) for match in _ACCESS_KEY.finditer(text)]
    found += [Finding("hex", *match.span(), None, 0.5) for match in _HEXADECIMAL.finditer(text)]
    return sorted(found, key=lambda finding: (finding.start, KINDS.index(finding.kind)))


_FINDINGS = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("name", pa.string()), ("score", pa.float64()),
]))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, the findings of its whole ``text``, for every row of ``documents``.

    A null or empty text has none, repeated rows are scanned each, and other
    columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[finding._asdict() for finding in find_secrets(text.as_py())] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _FINDINGS)], ["doc_id", "secrets"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: long, end: long, name: string, score: double>>"
    )


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start.cast("string"), f.end.cast("string"))), ",")


def summarise_secrets(scanned: DataFrame) -> DataFrame:
    """Counts of the findings of fixed form, a digest of their places, and the places of all findings."""
    secrets = F.col("secrets")
    fixed = F.filter(secrets, lambda f: f.kind.isin(*FIXED_KINDS))
    count = lambda kind: F.size(F.filter(secrets, lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select("doc_id", *map(count, FIXED_KINDS), F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(secrets).alias("spans"))
