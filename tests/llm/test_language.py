"""What the language model learns from labels of very unequal size."""

from __future__ import annotations

import random

import pytest

from viewtally.llm import language

# Made-up word lists; texts are drawn from them.
ENGLISH = "the a of and to in is was that it for on with as his her they be at one have this from".split()
FRENCH = "le la les des une est dans que pour sur avec pas vous nous être cette mais ont plus par tout".split()
SCHEMA = "doc_id long, text string, lang string, piece string, draw double"


def _text(words: list[str], count: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=count))


def _docs(spark, rows: list[tuple]):
    return spark.createDataFrame([(i, *r, "x", 0.5) for i, r in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("french", [
    [_text(FRENCH, 800_000, 1), _text(FRENCH, 800_000, 2)],  # few texts of over 3 MB
    [_text(FRENCH, 30, 1)] * 5000,  # one text, again and again
], ids=["long", "repeated"])
def test_every_labelled_language_is_learnt(spark, french):
    english = [(_text(ENGLISH, 40, i), "en") for i in range(200)]
    docs = _docs(spark, english + [(t, "fr") for t in french])
    model = language.fit(docs, sample_bytes=200_000)
    assert model.languages == ["en", "fr"]
    found = language.identify(model, [_text(FRENCH, 20, 9), _text(ENGLISH, 20, 9)])
    assert found["lang"].tolist() == ["fr", "en"]


def test_a_corpus_without_labels_keeps_its_texts(spark):
    docs = _docs(spark, [(_text(ENGLISH, 30, i), None) for i in range(50)] + [("12 ½ ²", None), (None, None), ("", None)])
    kept = language.drop_unknown(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(50))


def test_signs_are_no_letters():
    model = language.train({"de": ["ein Haus und ein Hund " * 9], "en": ["a house and a dog " * 9]})
    texts = ["½", "² ① 12", "ª", "中", "é", "_"]
    assert (language.identify(model, texts)["lang"] != language.UNKNOWN).tolist() == [False, False, True, True, True, False]


def test_equal_code_lengths_go_to_the_first_name():
    model = language.train({"b": ["same text"], "a": ["same text"]})
    assert language.identify(model, ["same"])["lang"].tolist() == ["a"]
