"""License mentions in whole texts, found by ordered signature rules.

Texts are read as their words: lower-cased letters, digits and other
characters beyond ASCII.  A keyword test on the raw text decides whether any
rule can match at all; then each license's own keywords decide which of its
rules run.  Rules have priorities: a detection that lies within the span of one
of higher priority is dropped, so that the name of a longer license does not
count as the shorter one that it contains.  Base phrases are never dropped.
License texts that stand without a name are known by their own sentences.  The time
for a text grows in proportion to its length, however many mentions it holds.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that count at every place where their words stand consecutively.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, keyword that any of these names has, and how the license is named, as words.
#: A name that contains another's stands before it.
LICENSES = [
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: (?:version|v) ?3)?"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?:(?: version| ?v)? ?3(?: 0)?)?"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public license (?:version|v) ?3"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license (?:version|v) ?2(?: 1)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl(?: version| ?v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version| ?v)? ?2(?: 1)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3", "general public", r"(?:gnu )?general public license (?:version|v) ?3(?: 0)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public license (?:version|v) ?2(?: 0)?"),
    ("gpl-1", "general public", r"(?:gnu )?general public license (?:version|v) ?1(?: 0)?"),
    ("gpl", "general public", r"(?:gnu )?general public license"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl(?: version| ?v)? ?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl(?: version| ?v)? ?2(?: 0)?"),
    ("gpl-1", "gpl", r"(?:gnu )?gpl(?: version| ?v)? ?1(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: (?:version|v) ?1(?: \d)?)?"),
    ("apache-2", "apache", r"apache (?:software )?license(?: version)? v?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license(?: version)? v?1 1"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("bsd-4-clause", "bsd", r"(?:4|four) clause bsd(?: license)?|original bsd license"),
    ("bsd-3-clause", "bsd", r"(?:3|three) clause bsd(?: license)?|(?:new|modified|revised) bsd license"),
    ("bsd-2-clause", "bsd", r"(?:2|two) clause bsd(?: license)?|simplified bsd license|freebsd license"),
    ("0bsd", "bsd", r"0bsd|zero clause bsd(?: license)?"),
    ("bsd", "bsd", r"bsd license"),
    ("mit-0", "mit", r"mit no attribution(?: license)?|mit 0"),
    ("mit", "mit", r"mit license"),
    ("mit", "expat", r"expat license"),
    ("isc", "isc", r"isc license"),
    ("mpl-2", "mozilla", r"mozilla public license(?: (?:version|v))? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: (?:version|v))? ?1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2", "eclipse", r"eclipse public license(?: (?:version|v))? ?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public license(?: (?:version|v))? ?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("eupl", "european union public", r"european union public licen[cs]e(?: (?:version|v) ?1 [12])?"),
    ("cddl", "common development", r"common development and distribution license(?: 1 [01])?"),
    ("cpl", "common public", r"common public license(?: (?:version|v) ?1 0)?"),
    ("artistic-2", "artistic", r"artistic license(?: (?:version|v))? ?2(?: 0)?"),
    ("artistic", "artistic", r"artistic license"),
    ("boost", "boost", r"boost software license(?: (?:version|v)? ?1(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("openssl", "openssl", r"openssl license"),
    ("python", "python", r"python software foundation license"),
    ("python", "psf", r"psf license"),
    ("php", "php", r"php license(?: (?:version|v)? ?3 0\d?)?"),
    ("ofl", "open font", r"(?:sil )?open font license(?: (?:version|v)? ?1 1)?"),
    ("unlicense", "unlicense", r"the unlicense|unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("wtfpl", "what the fuck", r"do what the fuck you want to public license"),
    ("odbl", "open data", r"open (?:data commons open )?database license"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "nc nd", r"(?:cc|creative commons) by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", "nc sa", r"(?:cc|creative commons) by nc sa(?: \d \d)?"),
    ("cc-by-nc", "by nc", r"(?:cc|creative commons) by nc(?: \d \d)?"),
    ("cc-by-nd", "by nd", r"(?:cc|creative commons) by nd(?: \d \d)?"),
    ("cc-by-sa", "by sa", r"(?:cc|creative commons) by sa(?: \d \d)?"),
    ("cc-by", "cc by", r"cc by(?: \d \d)?"),
    ("cc", "creative commons", r"creative commons(?: attribution)?(?: license)?"),
]

#: How a license is mentioned: confidence, and the words around its name.
MENTIONS = [
    (1.0, r"spdx license identifier {name}"),
    (0.95, r"(?:re)?(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?{name}"),
    (0.9, r"under (?:the )?(?:terms|conditions) of (?:the )?{name}"),
    (0.85, r"(?:subject to|governed by|covered by) (?:the )?{name}"),
    (0.8, r"(?:copy|text) of (?:the )?{name}"),
    (0.6, r"{name}"),
]

#: Notices that name no license, and sentences of license texts: label, keyword,
#: confidence, words.
NOTICES = [
    ("mit", "hereby granted", 0.9, r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby granted", 0.9, r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-3-clause", "endorse or promote", 0.9, r"may be used to endorse or promote products derived from this software"),
    ("bsd", "binary forms", 0.9, r"redistribution and use in source and binary forms(?: with or without modification)?"),
    ("zlib", "altered source", 0.9, r"altered source versions must be plainly marked as such"),
    ("boost", "machine executable", 0.9, r"machine executable object code generated by a source language processor"),
    ("unlicense", "unencumbered", 0.9, r"this is free and unencumbered software(?: released into the public domain)?"),
    ("all-rights-reserved", "rights reserved", 0.7, r"all rights reserved"),
    ("public-domain", "public domain", 0.7, r"(?:in|into|to) the public domain"),
    ("proprietary", "proprietary", 0.7, r"(?:proprietary and confidential|confidential and proprietary)"),
]

#: No rule can match a text without one of these (lower-cased, as written).
GATES = [b"licen", b"cc", b"rights", b"public", b"proprietary", b"creative", b"spdx", b"wtfpl", b"0bsd", b"clause", b"gpl", b"mit",
         b"hereby", b"binary", b"endorse", b"altered", b"executable", b"unencumbered"]


class Rule(NamedTuple):
    priority: int  # 0 comes first
    label: str
    keyword: str
    confidence: float
    pattern: re.Pattern


class Detection(NamedTuple):
    label: str
    start: int  # in words
    end: int
    confidence: float


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """Every mention of every license, the most telling first."""
    out = []
    for confidence, around in MENTIONS:
        for label, keyword, name in LICENSES:
            out.append((label, keyword, confidence, around.format(name=f"(?:{name})")))
    out += [(label, keyword, confidence, words) for label, keyword, confidence, words in NOTICES]
    return [Rule(i, label, keyword, sure, re.compile(f"(?<= ){words}(?= )")) for i, (label, keyword, sure, words) in enumerate(out)]


_WORD_BYTES = bytes(
    b + 0x20 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


class Line:
    """A text's words with single spaces between and around them, and where each starts."""

    def __init__(self, words: list[str]):
        self.text = f" {' '.join(words)} "
        self.starts = np.cumsum([1] + [len(w) + 1 for w in words])

    def word_at(self, place: int) -> int:
        """The number of the word that starts at a place of the text."""
        return int(np.searchsorted(self.starts, place))

    def phrase_places(self, phrase: str) -> list[int]:
        """Word numbers at which a phrase starts, overlapping places included."""
        found, at = [], self.text.find(f" {phrase} ")
        while at >= 0:
            found.append(self.word_at(at + 1))
            at = self.text.find(f" {phrase} ", at + 1)
        return found


class Spans:
    """Spans of which none lies within another, so that both ends ascend together and
    one search tells whether any holds a new span."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Take a span, unless it lies within one taken before."""
        after = bisect_right(self.starts, start)
        if after and self.ends[after - 1] >= end:
            return False
        inner = slice(bisect_left(self.starts, start), bisect_right(self.ends, end))
        self.starts[inner], self.ends[inner] = [start], [end]
        return True


def detect(line: Line) -> list[Detection]:
    """Detections of all rules in a text, without those that lie within one of
    higher priority."""
    taken, found = Spans(), []
    present = {k: k in line.text for k in {r.keyword for r in rules()}}
    for rule in rules():
        if present[rule.keyword]:
            for m in rule.pattern.finditer(line.text):
                if taken.add(m.start(), m.end()):
                    found.append(Detection(rule.label, line.word_at(m.start()), line.word_at(m.end() + 1), rule.confidence))
    return found


SCAN = (
    "struct<n_words: bigint, n_base: bigint, first_word: bigint, last_word: bigint, base_labels: array<string>, labels: array<string>, "
    "score: double, detections: array<struct<label: string, start: bigint, end: bigint, confidence: double>>>"
)


def scan(text: str | None) -> dict:
    """Scan one whole text; see ``scan_licenses``."""
    raw = (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES)
    words = raw.split()
    out = {"n_words": len(words), "n_base": 0, "first_word": None, "last_word": None, "base_labels": [], "labels": [], "score": 0.0, "detections": []}
    if not any(gate in raw for gate in GATES):
        return out
    words = [w.decode("utf-8", "surrogatepass") for w in words]
    line = Line(words)
    places = {label: line.phrase_places(phrase) for phrase, label in BASE_PHRASES.items()}
    starts = [x for found in places.values() for x in found]
    found = detect(line)
    base = sorted({label for label, x in places.items() if x})
    return out | {
        "n_base": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": base,
        "labels": sorted({*base, *(d.label for d in found)}),
        "score": 1.0 if base else max((d.confidence for d in found), default=0.0),
        "detections": [d._asdict() for d in sorted(found, key=lambda d: (d.start, d.end))],
    }


def scan_licenses(docs: DataFrame, text_column: str = "text", scan_column: str = "licenses") -> DataFrame:
    """``docs`` with the struct ``scan_column``, which replaces a column of that
    name: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (places of
    base phrases: how many, and the least and greatest start, in words from 0);
    ``base_labels`` and ``labels`` (distinct and sorted; the latter with those of
    the rules); ``score`` (the greatest confidence, 1 for a base phrase, 0 for
    none); and ``detections`` of the rules with their spans in words.

    A null or empty text has no words and no labels.
    """
    kept = [c for c in docs.columns if c != scan_column]
    kind = pa.struct([
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64()),
        ("detections", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64())]))),
    ])

    @F.arrow_udf(SCAN)
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t) for t in texts.to_pylist()], kind)

    return docs.select(*kept).withColumn(scan_column, scanned(F.col(text_column).cast("string")))
