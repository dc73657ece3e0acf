"""Licence statements in texts, found by ordered signature rules.

A rule is a regular expression over the text's words, a keyword without which
it can't match, and a priority. Where detections overlap, one that lies inside
another of the same or a higher priority is dropped. The rules are hand-written
phrases for each licence, set into the usual forms of a licence statement.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .rows import free_names, read_table, text_of

# Phrases whose every occurrence counts, and their labels.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# label, regular expression of the licence's name in words, a word of it that the text must hold
NAMES = [
    ("mit", r"(?:mit|expat|x11)", ""),
    ("apache-1.1", r"apache (?:software )?(?:license )?(?:version )?1 1", "apache"),
    ("apache-2.0", r"apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?", "apache"),
    ("gpl-2.0", r"(?:gnu )?(?:general public license|gpl) ?(?:version |v ?)?2(?: 0)?", ""),
    ("gpl-3.0", r"(?:gnu )?(?:general public license|gpl) ?(?:version |v ?)?3(?: 0)?", ""),
    ("lgpl-2.1", r"(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v ?)?2 1", "l"),
    ("lgpl-3.0", r"(?:gnu )?(?:lesser general public license|lgpl) ?(?:version |v ?)?3(?: 0)?", "l"),
    ("agpl-3.0", r"(?:gnu )?(?:affero general public license|agpl) ?(?:version |v ?)?3(?: 0)?", "a"),
    ("bsd-2-clause", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", "bsd"),
    ("bsd-3-clause", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)", "bsd"),
    ("bsd-4-clause", r"(?:bsd 4 clause|4 clause bsd|original bsd)", "bsd"),
    ("mpl-1.1", r"(?:mozilla public license|mpl) ?(?:version |v ?)?1 1", "m"),
    ("mpl-2.0", r"(?:mozilla public license|mpl) ?(?:version |v ?)?2 0", "m"),
    ("epl-1.0", r"(?:eclipse public license|epl) ?(?:version |v ?)?1 0", "e"),
    ("epl-2.0", r"(?:eclipse public license|epl) ?(?:version |v ?)?2 0", "e"),
    ("cddl-1.0", r"(?:common development and distribution license|cddl) ?(?:version |v ?)?1 0", "c"),
    ("cc0-1.0", r"(?:creative commons zero|cc0|cc 0)(?: (?:version |v ?)?1 0)?(?: universal)?", "c"),
    ("cc-by-3.0", r"(?:creative commons attribution|cc by) ?3 0", "c"),
    ("cc-by-4.0", r"(?:creative commons attribution|cc by) ?4 0", "c"),
    ("cc-by-sa-3.0", r"(?:creative commons attribution share ?alike|cc by sa) ?3 0", "c"),
    ("cc-by-sa-4.0", r"(?:creative commons attribution share ?alike|cc by sa) ?4 0", "c"),
    ("cc-by-nc-4.0", r"(?:creative commons attribution non ?commercial|cc by nc) ?4 0", "c"),
    ("cc-by-nd-4.0", r"(?:creative commons attribution no ?deriv\w*|cc by nd) ?4 0", "c"),
    ("cc-by-nc-sa-4.0", r"(?:creative commons attribution non ?commercial share ?alike|cc by nc sa) ?4 0", "c"),
    ("cc-by-nc-nd-4.0", r"(?:creative commons attribution non ?commercial no ?deriv\w*|cc by nc nd) ?4 0", "c"),
    ("isc", r"(?:isc|internet systems consortium)", ""),
    ("zlib", r"(?:zlib|zlib libpng)", "zlib"),
    ("bsl-1.0", r"(?:boost software|bsl) ?(?:license )?(?:version |v ?)?1 0", "b"),
    ("unlicense", r"(?:the )?unlicense", "unlicense"),
    ("wtfpl", r"(?:do what the fuck you want to public|wtfpl)", ""),
    ("artistic-2.0", r"(?:perl )?artistic (?:license )?2 0", "artistic"),
    ("python-2.0", r"(?:python software foundation|psf|python) (?:license )?(?:version )?2(?: 0)?", "p"),
    ("ofl-1.1", r"(?:sil )?(?:open font license|ofl) ?(?:version |v ?)?1 1", ""),
    ("eupl-1.2", r"(?:european union public licen[cs]e|eupl) ?(?:version |v ?)?1 2", ""),
    ("postgresql", r"postgresql", "postgresql"),
    ("openssl", r"openssl", "openssl"),
    ("ms-pl", r"(?:microsoft public|ms pl)", "m"),
    ("proprietary", r"(?:proprietary|commercial)", ""),
]

# The same for families of licences, where no version is given.
FAMILIES = [
    ("apache", r"apache(?: software| public)?", "apache"),
    ("gpl", r"(?:gnu )?gpl", "gpl"),
    ("gpl", r"(?:gnu )?general public", "general public"),
    ("lgpl", r"(?:gnu )?lgpl", "lgpl"),
    ("lgpl", r"(?:gnu )?(?:lesser|library) general public", "general public"),
    ("agpl", r"(?:gnu )?agpl", "agpl"),
    ("agpl", r"(?:gnu )?affero general public", "affero"),
    ("bsd", r"bsd(?: style| type)?", "bsd"),
    ("mpl", r"mpl", "mpl"),
    ("mpl", r"mozilla public", "mozilla"),
    ("epl", r"epl", "epl"),
    ("epl", r"eclipse public", "eclipse"),
    ("cddl", r"cddl", "cddl"),
    ("cddl", r"common development and distribution", "common development"),
    ("cc", r"creative commons", "creative commons"),
    ("cc-by", r"(?:creative commons attribution|cc by)", "c"),
    ("cc-by-sa", r"(?:creative commons attribution share ?alike|cc by sa)", "c"),
    ("cc-by-nc", r"(?:creative commons attribution non ?commercial|cc by nc)", "c"),
    ("cc-by-nd", r"(?:creative commons attribution no ?deriv\w*|cc by nd)", "c"),
    ("cc-by-nc-sa", r"(?:creative commons attribution non ?commercial share ?alike|cc by nc sa)", "c"),
    ("cc-by-nc-nd", r"(?:creative commons attribution non ?commercial no ?deriv\w*|cc by nc nd)", "c"),
    ("bsl", r"boost software", "boost"),
    ("python", r"(?:python software foundation|psf)", "p"),
    ("ofl", r"(?:sil )?(?:open font|ofl)", ""),
    ("eupl", r"(?:european union public|eupl)", ""),
]

# Names with a version that need no statement around them.
VERSIONS = [
    ("apache-1.1", r"apache (?:software )?licen[cs]e (?:version |v ?)?1 1", "apache"),
    ("apache-2.0", r"apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?", "apache"),
    ("gpl-2.0", r"(?:gnu )?general public licen[cs]e (?:version |v ?)?2(?: 0)?", "general public"),
    ("gpl-3.0", r"(?:gnu )?general public licen[cs]e (?:version |v ?)?3(?: 0)?", "general public"),
    ("lgpl-2.1", r"(?:gnu )?lesser general public licen[cs]e (?:version |v ?)?2 1", "general public"),
    ("lgpl-3.0", r"(?:gnu )?lesser general public licen[cs]e (?:version |v ?)?3(?: 0)?", "general public"),
    ("agpl-3.0", r"(?:gnu )?affero general public licen[cs]e (?:version |v ?)?3(?: 0)?", "affero"),
    ("mpl-1.1", r"mozilla public licen[cs]e (?:version |v ?)?1 1", "mozilla"),
    ("mpl-2.0", r"mozilla public licen[cs]e (?:version |v ?)?2 0", "mozilla"),
    ("epl-1.0", r"eclipse public licen[cs]e (?:version |v ?)?1 0", "eclipse"),
    ("epl-2.0", r"eclipse public licen[cs]e (?:version |v ?)?2 0", "eclipse"),
    ("eupl-1.2", r"european union public licen[cs]e (?:version |v ?)?1 2", "european"),
]

# Names that are also plain words or other things. Only a word for licence tells that one is meant.
PLAIN = {"mit", "isc", "zlib", "postgresql", "openssl", "proprietary"}

# Below all others, so that a rule with a version wins where both match.
FAMILY_PRIORITY = 0

# priority, form of a statement around a name, a word that the text must hold, confidence
FORMS = [
    (5, r"spdx license identifier {name}", "spdx", 1.0),
    (4, r"(?:is |are )?(?:dual )?licen[cs]ed under (?:the )?(?:terms of )?(?:the |an? )?{name}(?: licen[cs]e)?(?: version \d(?: \d)?)?", "under", 0.95),
    (4, r"(?:released|distributed|available|provided|published) under (?:the )?(?:terms of )?(?:the |an? )?{name}(?: licen[cs]e)?", "under", 0.95),
    (3, r"(?:subject to|governed by|in accordance with|terms of|conditions of) (?:the |an? )?{name}(?: licen[cs]e)?", "", 0.85),
    (3, r"licen[cs]e {name}", "licen", 0.8),
    (2, r"{name} licen[cs]ed?(?: version \d(?: \d)?)?", "licen", 0.75),
]

# Usual notices that name no version. Names that are also plain words need the word licence.
NOTICES = [
    *[(name, rf"under (?:the )?(?:gnu )?{name}", name) for name in ("gpl", "lgpl", "agpl", "mpl", "epl", "cddl")],
    *[(name, rf"{name} licen[cs]e", name) for name in ("artistic", "python")],
    ("bsl", r"boost licen[cs]e", "boost"),
    ("apache", r"licensed to the apache software foundation asf under one or more contributor license agreements", "contributor"),
    ("lgpl", r"under the terms of the gnu (?:lesser|library) general public license as published by the free software foundation", "foundation"),
    ("agpl", r"under the terms of the gnu affero general public license as published by the free software foundation", "affero"),
]

# Sentences of the licences' own texts.
TEXTS = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "permission"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "permission"),
    ("bsd-3-clause", r"neither the name of .{1,80}? nor the names of its contributors may be used to endorse", "endorse"),
    ("bsd-2-clause", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("apache-2.0", r"you may not use this file except in compliance with the license", "compliance"),
    ("gpl", r"under the terms of the gnu general public license as published by the free software foundation", "foundation"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("zlib", r"altered source versions must be plainly marked as such", "plainly"),
    ("all-rights-reserved", r"all rights reserved", "reserved"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern[bytes]
    keywords: frozenset[str]
    priority: int
    confidence: float


def rules() -> list[Rule]:
    """The rules in the order of their priority, highest first."""
    out = []
    for priority, form, word, confidence in FORMS:
        for label, name, own in NAMES:
            said = form
            if label in PLAIN and "licen" not in form.partition("{name}")[0]:
                said = form.replace("(?: licen[cs]e)?", " licen[cs]e")
            text = rf"(?<![^ ]){said.format(name=f'(?:{name})')}(?![^ ])"
            keywords = {word, own if len(own) > 1 else ""} - {""}
            out.append(Rule(label, re.compile(text.encode()), frozenset(keywords), priority, confidence))
        for label, name, own in FAMILIES:
            text = rf"(?<![^ ]){form.format(name=f'(?:{name})')}(?![^ ])"
            keywords = {word, own if len(own) > 1 else ""} - {""}
            out.append(Rule(label, re.compile(text.encode()), frozenset(keywords), FAMILY_PRIORITY, confidence - 0.1))
    for label, text, word in VERSIONS:
        out.append(Rule(label, re.compile(rf"(?<![^ ]){text}(?![^ ])".encode()), frozenset([word]), 2, 0.75))
    for label, text, word in NOTICES:
        out.append(Rule(label, re.compile(rf"(?<![^ ]){text}(?![^ ])".encode()), frozenset([word]), FAMILY_PRIORITY, 0.6))
    for label, text, word in TEXTS:
        out.append(Rule(label, re.compile(rf"(?<![^ ]){text}(?![^ ])".encode()), frozenset([word]), 6, 1.0))
    for phrase, label in BASE.items():
        out.append(Rule(label, re.compile(rf"(?<![^ ]){phrase}(?![^ ])".encode()), frozenset(phrase.split()[:1]), 1, 0.7))
    return sorted(out, key=lambda r: -r.priority)


# Every rule needs one of these words or beginnings of words.
GATE = ("licen", "under", "rights", "permission", "redistribution", "compliance", "unencumbered", "plainly", "endorse",
        "subject to", "governed by", "accordance", "terms of", "conditions of")

# A-Z in lower case, and a space for each ASCII character that is no letter or digit.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Detection:
    """A rule's match; ``start`` and ``end`` count words, the end exclusive."""

    label: str
    start: int
    end: int
    priority: int
    confidence: float


class Scanner:
    """Applies the rules to texts."""

    def __init__(self) -> None:
        self._rules = rules()
        self._keywords = ahocorasick.Automaton()
        for word in {*GATE, *(w for r in self._rules for w in r.keywords)}:
            self._keywords.add_word(word, word)
        self._keywords.make_automaton()

    def scan(self, text: str) -> tuple[int, list[Detection], list[Detection]]:
        """The number of words, every place of a base phrase, and the detections that stay."""
        words = text.encode().translate(_WORDS).split()
        joined = b" ".join(words)
        if not any(word.encode() in joined for word in GATE):
            return len(words), [], []
        present = {word for _, word in self._keywords.iter(joined.decode())}
        gaps = np.flatnonzero(np.frombuffer(joined, "u1") == 32)
        found = []
        for rule in self._rules:
            if rule.keywords <= present:
                for m in rule.pattern.finditer(joined):
                    start, end = np.searchsorted(gaps, m.span()).tolist()
                    found.append(Detection(rule.label, start, end + 1, rule.priority, rule.confidence))
        return len(words), sorted((d for d in found if d.priority == 1), key=lambda d: d.start), suppress(found)


def suppress(found: list[Detection]) -> list[Detection]:
    """Drop each detection that lies inside another of the same or a higher
    priority; of equal ones the first by label stays. In order of their starts."""
    kept: list[Detection] = []
    # of the priorities so far: starts in order, and the furthest end of a detection up to each
    higher: list[tuple[list[int], list[int]]] = []
    for _, same in groupby(sorted(found, key=lambda d: (-d.priority, d.start, -d.end, d.label)), lambda d: d.priority):
        starts, ends = [], []
        for d in same:
            inside = bool(ends) and d.end <= ends[-1]
            if not inside and not any((i := bisect_right(s, d.start)) and d.end <= e[i - 1] for s, e in higher):
                kept.append(d)
            starts.append(d.start)
            ends.append(max(d.end, ends[-1] if ends else 0))
        higher.append((starts, ends))
    return sorted(kept, key=lambda d: (d.start, d.end, d.label))


@cache
def _worker_scanner() -> Scanner:
    return Scanner()


_DETECTION = "struct<label: string, start: bigint, end: bigint, priority: int, confidence: double>"


def find_licenses(docs: DataFrame) -> DataFrame:
    """Adds ``licenses``: ``n_words``, ``base`` (every place of a phrase of BASE)
    and ``found`` (the detections that stay), both with label, start and end in
    words, priority and confidence. Null texts count as empty. If the frame has a
    column of that name, the new one gets an underscore in front."""

    @F.pandas_udf(f"n_words bigint, base array<{_DETECTION}>, found array<{_DETECTION}>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = _worker_scanner()
        for texts in batches:
            rows = [scanner.scan(t) for t in texts]
            yield pd.DataFrame({
                "n_words": [r[0] for r in rows],
                "base": [[vars(d) for d in r[1]] for r in rows],
                "found": [[vars(d) for d in r[2]] for r in rows],
            })

    (name,) = free_names(docs, "licenses")
    return docs.withColumn(name, scanned(text_of("text")))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word count, base phrases, labels and confidence of the licences in each of ``documents``."""
    found = find_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")

    def listed(*arrays):
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*arrays))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        listed("base.label").alias("base_labels"),
        listed("base.label", "found.label").alias("labels"),
        F.coalesce(F.array_max("found.confidence"), F.lit(0.0)).alias("score"),
    )
