"""Secret scans on texts made up for these tests; none of the credentials is real."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from crumbline.llm.secret_scan import FIXED_KINDS, find_secrets, scan_secrets, summarise_secrets


def _literals(text: str) -> list[tuple[str, str]]:
    return [(text[f.start : f.end], f.name) for f in find_secrets(text) if f.kind == "literal"]


@pytest.mark.parametrize("text, found", [
    ('KEY = "f8Jq92kLm3Zx"\nbackup = KEY\ndb_password = backup', [("f8Jq92kLm3Zx", "db_password")]),
    ('password: str = "hunter2hunter2x"', [("hunter2hunter2x", "password")]),
    ('{"db": {"dbPassword": "s3cr3t-Value!99"}}', [("s3cr3t-Value!99", "dbPassword")]),
    ('secret = "q8Z3mK1x" + "Lp0vR7tW"', [("q8Z3mK1x", "secret"), ("Lp0vR7tW", "secret")]),
    ("A=Zx81kdjeu2\nexport API_TOKEN=${A}", [("Zx81kdjeu2", "API_TOKEN")]),
    ("--passwd=Zx81kdjeu2 --user=Zx81kdjeu3", [("Zx81kdjeu2", "passwd")]),
    ('colour = "f8Jq92kLm3Zx"', []),
    ('password = "changeme"', []),
    ('if password == "f8Jq92kLm3Zx":', []),
    ("Secret: information about cats", []),
])
def test_literals_are_found_by_the_names_they_reach(text, found):
    assert _literals(text) == found


def _plain(text: str) -> tuple:
    """The findings of fixed form, by their patterns as they are."""
    label = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    spans = [(m.start(), 0, m.end()) for m in label.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    listed = ",".join(f"{FIXED_KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))
    return *([kind for _, kind, _ in spans].count(i) for i in range(3)), hashlib.sha256(listed.encode()).hexdigest()


def test_fixed_forms_equal_their_patterns(spark):
    chosen = random.Random(8)
    parts = ["token", "Secret", "api_KEY", "paſſword", ":", "=", " ", '"', "'", "é", "\n", "AKIA", "AKIAABCDEFGH12345", "0a1b" * 8, "0a1b" * 7, "abc", "x9_Z", "👍"]
    texts = {i: "".join(chosen.choices(parts, k=chosen.randrange(40))) for i in range(1500)} | {1500: None, 1501: ""}
    table = spark.createDataFrame([(i, text, "clash") for i, text in texts.items()], "doc_id long, text string, secrets string")
    got = {row.doc_id: tuple(row)[1:5] for row in summarise_secrets(scan_secrets(table)).collect()}
    assert got == {i: _plain(text or "") for i, text in texts.items()}
    assert scan_secrets(table.limit(0)).count() == 0


def test_time_grows_with_the_text_only():
    started = time.monotonic()
    for text in ("a" * 10**6 + "=", 'a = "' * 10**5, "a = a + a\n" * 10**5 + "password = a", 'a = a + "x1y2z3w4"\n' * 30_000 + "password = a"):
        find_secrets(text)
    assert time.monotonic() - started < 30
