"""Words of sources against a plain count."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from viewtally.llm import source_terms


def _plain(rows: list[tuple]) -> set[tuple]:
    """The whole report from (text, lang, source), with Python's whole numbers."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    used, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    kept = {lang: {t for t, n in c.items() if n >= 3} for lang, c in documents.items()}

    def shares(lang: str, counts: Counter) -> dict[str, int]:
        total = sum(counts[t] for t in kept[lang])
        return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept[lang])) for t in kept[lang]}

    whole = {lang: shares(lang, sum((c for (x, _), c in used.items() if x == lang), Counter())) for lang in kept}
    own = {key: shares(key[0], c) for key, c in used.items()}
    out = set()
    for (lang, source), p in own.items():
        pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in p), s) for (x, s), q in own.items() if x == lang and s != source]
        terms = [(-((p[t] - q) ** 2 // q), t) for t, q in whole[lang].items() if used[lang, source][t] and p[t] > q]
        for part, found in (("pair", pairs), ("term", terms)):
            order = sorted(found, key=lambda x: (x[0], x[1].encode()))
            out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(order, 1) if part == "pair" or rank <= 200}
    return out


def _report(docs) -> set[tuple]:
    rows = [tuple(r) for r in docs.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


# Made-up texts: nulls, no words, words that differ late or only in length, other letters, text ends with letters on both sides.
ODD = [
    ("Abcdefgh abcdefghi abcdefghij, ABCDEFGH!", "en", "a"), ("abcdefghi abcdefgh", "en", "b"), ("abcdefgh abcdefghi x", "en", "b"),
    ("x" * 5000 + " " + "x" * 5001, "en", "a"), ("x" * 5001, "en", "c"), ("x" * 5001 + "1" + "x" * 5000, "en", None), ("ÄÖ Äö äö É", "de", "a"),
    ("ÄÖ-Äö", "de", "a"), ("ÄÖ", "de", "b"), (None, "de", "c"), ("", None, None), ("1 2 3", None, "a"), ("one", "fr", "a"),
] + [("one two", "en", "a"), ("two", "en", "b")] * 3


def test_report_of_odd_rows_is_that_of_a_plain_count(spark):
    docs = spark.createDataFrame([(*r, "x") for r in ODD], "text string, lang string, source string, term string")
    assert _report(source_terms.divergence(docs)) == _plain(ODD)
    assert _report(source_terms.divergence(docs, rows_at_once=3)) == _plain(ODD)
    assert source_terms.divergence(docs.limit(0)).count() == 0


def test_report_of_a_corpus_is_that_of_a_plain_count(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang", "source")
    assert _report(source_terms.source_divergence(spark, sf001)) == _plain([tuple(r) for r in docs.collect()])


@pytest.mark.parametrize("size", [7, 64])
def test_long_texts_are_counted_in_parts(monkeypatch, size):
    monkeypatch.setattr(source_terms, "_SLICE", size)
    text = b"one two three abcdefghijklmnopqrstuvwxyzabcdefghijklmnopqrstuvwxyz one, two" * 3
    parts = list(source_terms._parts(np.frombuffer(text, "u1"), 0, len(text)))
    assert b"".join(text[a:b] for a, b in parts) == text and len(parts) > 2
    assert sum(len(re.findall(rb"[a-z]+", text[a:b])) for a, b in parts) == len(re.findall(rb"[a-z]+", text))


def test_parts_of_long_texts_make_one_document(monkeypatch):
    monkeypatch.setattr(source_terms, "_SLICE", 32)
    texts = ["one two " * 20, "one", "two " * 9 + "three", None]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 4, "source": ["a"] * 4, "text": [t or "" for t in texts]})
    found = pa.Table.from_batches(source_terms._count(iter([batch])))
    sums = found.group_by("term").aggregate([("n", "sum"), ("documents", "sum")]).to_pylist()
    assert {(r["term"], r["n_sum"], r["documents_sum"]) for r in sums} == {(None, 0, 0), ("one", 21, 2), ("two", 29, 2), ("three", 1, 1)}
