"""License scan: ordered signature rules over the words of a text.

A text is reduced to its lower-cased words, joined by single spaces, so that
case, punctuation and line breaks never hide a notice.  Each rule is a
regular expression over those words and names one word that every match
contains; a rule is tried only on texts that have its word.  Detections are
then taken in order of priority, longer ones first, and one that lies within
an accepted detection is dropped: "apache license version 2 0" silences the
"license version 2 0" inside it.  Rules marked ``always`` are never silenced.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``pattern`` finds ``label``; ``word`` occurs in every match; the lowest ``priority`` wins."""

    label: str
    word: str
    pattern: str
    priority: int
    confidence: float
    always: bool = False


# Phrases that name a license wherever their words stand together.
PHRASES = (
    Rule("mit", "license", "mit license", 0, 0.8, True),
    Rule("apache", "license", "apache license", 0, 0.8, True),
    Rule("gpl", "license", "general public license", 0, 0.8, True),
)

# Label; title as written in notices; short identifier (both over words: "." and "-" are spaces).
TITLES = """
apache-1.0; apache (?:software )?license (?:version )?1 0; apache 1 0
apache-1.1; apache (?:software )?license (?:version )?1 1; apache 1 1
apache-2.0; apache (?:software )?license (?:version |v)?2(?: 0)?; apache 2 0
mit; (?:the )?mit (?:expat )?license; mit
mit-0; mit no attribution(?: license)?; mit 0
x11; (?:mit )?x11 license; x11
isc; (?:the )?isc license; isc
0bsd; (?:bsd )?zero clause (?:bsd )?license; 0bsd
bsd-1-clause; (?:bsd 1 clause|1 clause bsd) license; bsd 1 clause
bsd-2-clause; (?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd) license; bsd 2 clause
bsd-3-clause; (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd) license; bsd 3 clause
bsd-4-clause; (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd) license; bsd 4 clause
gpl-1.0; (?:gnu )?general public license (?:version |v)1(?: 0)?; gpl 1 0
gpl-2.0; (?:gnu )?general public license (?:version |v)2(?: 0)?; gpl 2 0
gpl-3.0; (?:gnu )?general public license (?:version |v)3(?: 0)?; gpl 3 0
lgpl-2.0; (?:gnu )?library general public license (?:version |v)2(?: 0)?; lgpl 2 0
lgpl-2.1; (?:gnu )?lesser general public license (?:version |v)2 1; lgpl 2 1
lgpl-3.0; (?:gnu )?lesser general public license (?:version |v)3(?: 0)?; lgpl 3 0
agpl-1.0; affero general public license (?:version |v)1(?: 0)?; agpl 1 0
agpl-3.0; (?:gnu )?affero general public license (?:version |v)3(?: 0)?; agpl 3 0
gfdl-1.1; (?:gnu )?free documentation license (?:version |v)1 1; gfdl 1 1
gfdl-1.2; (?:gnu )?free documentation license (?:version |v)1 2; gfdl 1 2
gfdl-1.3; (?:gnu )?free documentation license (?:version |v)1 3; gfdl 1 3
mpl-1.0; mozilla public license (?:version |v)?1 0; mpl 1 0
mpl-1.1; mozilla public license (?:version |v)?1 1; mpl 1 1
mpl-2.0; mozilla public license (?:version |v)?2 0; mpl 2 0
epl-1.0; eclipse public license (?:version |v)?1 0; epl 1 0
epl-2.0; eclipse public license (?:version |v)?2 0; epl 2 0
cddl-1.0; common development and distribution license (?:version |v)?1 0; cddl 1 0
cddl-1.1; common development and distribution license (?:version |v)?1 1; cddl 1 1
cpl-1.0; common public license (?:version |v)?1 0; cpl 1 0
ipl-1.0; ibm public license (?:version |v)?1 0; ipl 1 0
eupl-1.1; european union public (?:licence|license) (?:version |v)?1 1; eupl 1 1
eupl-1.2; european union public (?:licence|license) (?:version |v)?1 2; eupl 1 2
cecill-2.1; cecill (?:free software )?license (?:agreement )?(?:version |v)?2 1; cecill 2 1
artistic-1.0; artistic license (?:version |v)?1 0; artistic 1 0
artistic-2.0; artistic license (?:version |v)?2 0; artistic 2 0
afl-3.0; academic free license (?:version |v)?3 0; afl 3 0
osl-3.0; open software license (?:version |v)?3 0; osl 3 0
bsl-1.0; boost software license (?:version |v)?1 0; bsl 1 0
busl-1.1; business source license (?:version |v)?1 1; busl 1 1
sspl-1.0; server side public license (?:version |v)?1(?: 0)?; sspl 1 0
elastic-2.0; elastic license (?:version |v)?2(?: 0)?; elastic 2 0
ms-pl; microsoft public license; ms pl
ms-rl; microsoft reciprocal license; ms rl
zlib; (?:the )?zlib(?: libpng)? license; zlib
libpng-2.0; (?:png reference library|libpng) license (?:version |v)?2(?: 0)?; libpng 2 0
openssl; openssl license; openssl
php-3.01; php license (?:version |v)?3 01; php 3 01
python-2.0; (?:python software foundation|psf) license(?: agreement)?(?: version 2)?; python 2 0
ruby; ruby license; ruby
vim; vim license; vim
w3c; w3c software (?:notice and )?(?:document )?license; w3c
unicode-dfs; unicode (?:data files and software )?license(?: agreement)?; unicode dfs 2016
postgresql; postgresql license; postgresql
ncsa; university of illinois (?:ncsa )?open source license; ncsa
upl-1.0; universal permissive license (?:version |v)?1 0; upl 1 0
ofl-1.1; (?:sil )?open font license (?:version |v)?1 1; ofl 1 1
odbl-1.0; open (?:data commons open )?database license(?: version)?(?: v?1 0)?; odbl 1 0
odc-by-1.0; open data commons attribution license(?: version)?(?: v?1 0)?; odc by 1 0
pddl-1.0; public domain dedication and license(?: version)?(?: v?1 0)?; pddl 1 0
beerware; beer ?ware license; beerware
wtfpl; do what the fuck you want to public license; wtfpl
unlicense; the unlicense license; unlicense
openrail; (?:creativeml |bigscience )?open ?rail(?: m)? license; openrail
llama-community; llama \\d(?: \\d)? community license(?: agreement)?; llama community
cc-by-1.0; creative commons attribution 1 0(?: \\w+)? license; cc by 1 0
cc-by-2.0; creative commons attribution 2 0(?: \\w+)? license; cc by 2 0
cc-by-2.5; creative commons attribution 2 5(?: \\w+)? license; cc by 2 5
cc-by-3.0; creative commons attribution 3 0(?: \\w+)? license; cc by 3 0
cc-by-4.0; creative commons attribution 4 0(?: \\w+)? license; cc by 4 0
cc-by-sa-3.0; creative commons attribution share ?alike 3 0(?: \\w+)? license; cc by sa 3 0
cc-by-sa-4.0; creative commons attribution share ?alike 4 0(?: \\w+)? license; cc by sa 4 0
cc-by-nc-3.0; creative commons attribution non ?commercial 3 0(?: \\w+)? license; cc by nc 3 0
cc-by-nc-4.0; creative commons attribution non ?commercial 4 0(?: \\w+)? license; cc by nc 4 0
cc-by-nd-4.0; creative commons attribution no ?deriv(?:ative)?s 4 0(?: \\w+)? license; cc by nd 4 0
cc-by-nc-sa-4.0; creative commons attribution non ?commercial share ?alike 4 0(?: \\w+)? license; cc by nc sa 4 0
cc-by-nc-nd-4.0; creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0(?: \\w+)? license; cc by nc nd 4 0
"""

# Sentences of license texts and notices: label; a word of every match; pattern.
NOTICES = """
cc0-1.0; cc0; cc0 1 0(?: universal)?
cc0-1.0; waived; waived all copyright and related or neighboring rights
mit; granted; permission is hereby granted free of charge to any person obtaining a copy
isc; granted; permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd; redistribution; redistribution and use in source and binary forms with or without modification are permitted
bsd; redistributions; redistributions (?:of source code|in binary form) must (?:retain|reproduce) the above copyright notice
bsd; endorse; (?:may|used) (?:not )?be used to endorse or promote products derived from this software
apache-2.0; except; you may not use this file except in compliance with the license
gpl; redistribute; you can redistribute it and or modify it under the terms of the gnu general public license
lgpl; redistribute; you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl; redistribute; you can redistribute it and or modify it under the terms of the gnu affero general public license
mpl-2.0; subject; this source code form is subject to the terms of the mozilla public license
zlib; altered; altered source versions must be plainly marked as such
unlicense; unencumbered; free and unencumbered software released into the public domain
public-domain; domain; (?:released|placed|dedicated|is) (?:in|into|to|under) the public domain
proprietary; confidential; (?:proprietary and confidential|confidential and proprietary)
proprietary; unauthorized; unauthorized (?:copying|reproduction|use|distribution) of (?:this|these) \\w+
proprietary; prohibited; (?:redistribution|reproduction|copying) (?:is|are) (?:strictly )?prohibited
all-rights-reserved; rights; all rights reserved
all-rights-reserved; rechte; alle rechte vorbehalten
all-rights-reserved; droits; tous droits réservés
all-rights-reserved; derechos; todos los derechos reservados
"""


def build_rules() -> tuple[Rule, ...]:
    """All rules: the phrases, three forms of each title (identifier line, notice, title) and the sentences."""
    rules = list(PHRASES)
    for line in TITLES.strip().splitlines():
        label, title, short = line.split("; ")
        word = "licence" if "licence" in title and "license" not in title else "license"
        if "(?:licence|license)" in title:
            rules.append(Rule(label, "licence", title, 3, 0.9))
        if word not in title:
            word = title.split()[0]
        rules.append(Rule(label, "spdx", f"spdx license identifier {short}", 1, 1.0))
        rules.append(Rule(label, "licensed", f"licensed under (?:the |a )?(?:{short}|{title})", 2, 0.95))
        rules.append(Rule(label, word, title, 3, 0.9))
    for line in NOTICES.strip().splitlines():
        label, word, pattern = line.split("; ")
        rules.append(Rule(label, word, pattern, 4, 0.7))
    return tuple(rules)


_SEPARATORS = bytes(i for i in range(128) if not (48 <= i <= 57 or 65 <= i <= 90 or 97 <= i <= 122))
_WORDS = bytes.maketrans(
    _SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123))
)


class Detection(NamedTuple):
    """Words ``first_word`` to ``last_word`` (from 0) of a text name ``label``."""

    label: str
    first_word: int
    last_word: int
    confidence: float
    phrase: bool


class LicenseScanner:
    """Finds the detections of one set of rules in texts."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self._by_word: dict[bytes, list[tuple[Rule, re.Pattern[bytes]]]] = {}
        for rule in rules:
            pattern = re.compile(b"(?<= )(?:" + rule.pattern.encode() + b")(?= )")
            self._by_word.setdefault(rule.word.encode(), []).append((rule, pattern))
        self._gate = frozenset(self._by_word)

    def scan(self, text: str | None) -> tuple[int, list[Detection]]:
        """The number of words of ``text`` and its detections in text order."""
        words = (text or "").encode().translate(_WORDS).split()
        if self._gate.isdisjoint(words):
            return len(words), []
        line = b" " + b" ".join(words) + b" "
        found = []
        for word in self._gate.intersection(words):
            for rule, pattern in self._by_word[word]:
                first, counted = -1, 0
                for match in pattern.finditer(line):
                    first += line.count(b" ", counted, match.start())
                    counted = match.start()
                    found.append((rule, first, first + match.group().count(b" ")))
        return len(words), self._settle(found)

    @staticmethod
    def _settle(found: list[tuple[Rule, int, int]]) -> list[Detection]:
        """Take detections by priority and drop those inside one already taken."""
        found.sort(key=lambda x: (x[0].priority, x[1] - x[2], x[1], x[0].label))
        taken: list[Detection] = []
        # The widest places taken so far: none lies in another, so both lists ascend.
        starts: list[int] = []
        ends: list[int] = []
        for rule, first, last in found:
            before = bisect_right(starts, first)
            inside = before > 0 and ends[before - 1] >= last
            if rule.always or not inside:
                taken.append(Detection(rule.label, first, last, rule.confidence, rule.always))
            if not (rule.always or inside):
                covered = slice(bisect_left(starts, first), bisect_right(ends, last))
                starts[covered], ends[covered] = [first], [last]
        return sorted(taken, key=lambda d: (d.first_word, d.last_word, d.label))


DETECTIONS = "array<struct<label: string, first_word: long, last_word: long, confidence: double, phrase: boolean>>"


def scan_licenses(documents: DataFrame, rules: tuple[Rule, ...] | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``detections`` of every document's whole ``text``.

    A null or empty text has no words and no detections.  Repeated rows are
    scanned each; further columns are left out.  No shuffle: each text is
    read once, where it lies.
    """
    rules = rules or build_rules()
    kind = pa.list_(pa.struct([
        ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("confidence", pa.float64()), ("phrase", pa.bool_()),
    ]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(rules)
        for batch in batches:
            counts, detections = [], []
            for text in batch.column(1):
                n_words, found = scanner.scan(text.as_py())
                counts.append(n_words)
                detections.append([d._asdict() for d in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(detections, kind)],
                ["doc_id", "n_words", "detections"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, f"doc_id long, n_words long, detections {DETECTIONS}"
    )


def summarise_detections(scanned: DataFrame) -> DataFrame:
    """One row per scanned document: its labels, the places of named phrases and the highest confidence."""
    phrases = F.filter("detections", lambda d: d.phrase)
    starts = F.transform(phrases, lambda d: d.first_word)
    label_list = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d.label))), ",")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        label_list(phrases).alias("base_labels"),
        label_list(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d.confidence)), F.lit(0.0)).alias("score"),
    )
