"""Operators that read each text by itself, against brute force, the public
libraries, exact round trips and held-out labels."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from viewtally.llm import byte_bpe, decontamination, language, licenses, token_files, word_pieces
from viewtally.llm.pieces import PATTERN
from viewtally.session import fresh_dir

# Characters at which tokenizers and patterns differ easily.
LETTERS = " \n\t  a's'tbcdéß ll01.,!中\x1c\x85 　😀re the@+-()"


def _texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(LETTERS) for _ in range(rng.randrange(40))) for _ in range(count)]


def test_bpe_ids_equal_the_library():
    ranks = byte_bpe.read_ranks(byte_bpe.ranks_file())
    ours = byte_bpe.ByteBpe(ranks)
    theirs = tiktoken.Encoding("same", pat_str=PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    for text in [*_texts(1, 3000), "ab" * 20_000, "a  b \n c ", "<|endoftext|>"]:
        ids = ours.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == theirs.encode_ordinary(text)
        assert ours.decode(ids) == text.encode()


def test_perfect_hash_finds_its_keys_alone():
    keys = [str(i).encode() for i in range(500)]
    found = byte_bpe.PerfectHash(keys)
    assert found.find(keys) == list(range(500))
    assert found.find([b"x", b"500", b""]) == [-1, -1, -1]


@pytest.mark.parametrize("ids", [[], [7], [2**32 - 1, 0] * 3000, list(range(5000)), [9] * 4096])
def test_blocks_of_ids_round_trip(ids):
    ids = np.array(ids, "<u4")
    blocks = token_files.encode_blocks(ids)
    starts = np.cumsum([0, *map(len, blocks)])[:-1].tolist()
    assert np.array_equal(token_files.decode_blocks(b"".join(blocks), starts), ids)


def test_token_files_hold_what_the_library_encodes(spark, odd_docs, no_docs):
    files = token_files.write_tokens(odd_docs, token_files.tokenizer_file(), fresh_dir(spark, "test-tokens"))
    rows = sorted(token_files.read_tokens(files).collect(), key=lambda r: r.start)
    tokenizer = Tokenizer.from_file(token_files.tokenizer_file())
    want = {}
    for r in odd_docs.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.setdefault(r.doc_id, []).append((len(ids), zlib.crc32(ids.tobytes())))
    got, start = {}, 0
    for r in rows:
        assert r.start == start
        start += r.n_tokens
        got.setdefault(r.doc_id, []).append((r.n_tokens, r.ids_crc32))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    assert token_files.read_tokens(token_files.write_tokens(no_docs, token_files.tokenizer_file(), fresh_dir(spark, "t"))).count() == 0


def test_languages_of_held_out_documents(spark, sf01, odd_docs, no_docs):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()}
    found = [r for r in language.document_languages(spark, sf01).collect() if r.held_out and labels[r.doc_id]]
    assert np.mean([r.lang_pred == labels[r.doc_id] for r in found]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)
    kept = language.drop_unknown(odd_docs)
    assert kept.columns == odd_docs.columns
    assert not {3, 4, 5} & {r.doc_id for r in kept.collect()}
    assert language.drop_unknown(no_docs).count() == 0


def test_texts_in_known_languages_fit_at_any_length(spark, sf01):
    texts, held = {}, []
    rows = spark.read.parquet(os.path.join(sf01, "documents.parquet")).where("lang IS NOT NULL AND text IS NOT NULL")
    for r in rows.withColumn("held_out", language.held_out()).collect():
        if r.held_out:
            held.append(r.text)
        else:
            texts.setdefault(r.lang, []).append(r.text)
    model = language.train(texts)
    # Made-up texts; the token is no real one.
    token = 'token = "2abc3ff2ca8fb1e4c565a0eb63815530a948bdde" From reha reenti oution thti.'
    held = [t for t in held if re.search(r"[^\W\d_]", t)]
    assert language.identify(model, [*held, "Yes.", "HELLO WORLD", token, "THE CAT SAT ON THE MAT AND LOOKED AT THE DOG. " * 9]).fits.all()
    others = ["Привет, как дела? Это длинный текст.", "To jest zdanie po polsku, którego nie ma w danych i które jest długie", "wzclq zgtkdnf bsgvxq " * 9, "12", None]
    assert not language.identify(model, others).fits.any()


def test_long_texts_cost_the_same_in_parts(monkeypatch):
    model = language.train({"a": ["the cat sat on the mat " * 50], "b": ["der hund und die katze " * 50]})
    whole = language.code_lengths(model, [b"the cat und die mat " * 200])
    monkeypatch.setattr(language, "_BLOCK", 37)
    assert np.allclose(language.code_lengths(model, [b"the cat und die mat " * 200]), whole, rtol=1e-4)


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_licence_detections():
    scanner = licenses.Scanner()
    assert len(licenses.rules()) >= 200
    count, base, found = scanner.scan("Intro. Licensed under the Apache License, Version 2.0. And MIT-License, mit license")
    assert count == 14
    assert [(d.label, d.start) for d in base] == [("apache", 4), ("mit", 10), ("mit", 12)]
    assert "apache-2.0" in {d.label for d in found} and "mit" in {d.label for d in found}
    assert scanner.scan("") == (0, [], [])
    assert scanner.scan("a submit license")[1:] == ([], [])


@pytest.mark.parametrize(("text", "labels"), [
    ("Licensed under the GPL.", {"gpl"}),
    ("It is released under the BSD license.", {"bsd"}),
    ("You may use it under the LGPL.", {"lgpl"}),
    ("Licensed under the Mozilla Public License", {"mpl"}),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike license", {"cc-by-sa"}),
    ("licensed under Creative Commons Attribution", {"cc-by"}),
    ("Use of this source code is governed by a BSD-style license", {"bsd"}),
    ("Licensed under the GPL, version 3", {"gpl-3.0"}),
    ("released under the Mozilla Public License 2.0", {"mpl-2.0"}),
    ("licensed under a Creative Commons Attribution 4.0 International License", {"cc-by-4.0"}),
    ("Released under the new BSD license", {"bsd-3-clause"}),
    ("The server runs under Apache, published under the artistic direction of Python fans", set()),
])
def test_licence_families_without_a_version(text, labels):
    assert {d.label for d in licenses.Scanner().scan(text)[2]} == labels


# Sentences made up for the test, and their labels; none of them stands in the rules.
LABELLED = [
    ("Apache License 2.0", {"apache-2.0"}),
    ("GNU General Public License v3.0", {"gpl-3.0"}),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"mpl-2.0"}),
    ("The merger is subject to commercial considerations.", set()),
    ("The course is provided under MIT supervision.", set()),
    ("The code is available under the MIT licence.", {"mit"}),
    ("Licensed under MIT", {"mit"}),
    ("See the GNU Lesser General Public License, version 2.1, for details", {"lgpl-2.1"}),
    ("A driver needs a licence to drive; all routes are under review", set()),
    ("The postgresql server runs in accordance with openssl settings", set()),
    ("You need a commercial license to use it in production.", {"proprietary"}),
]


@pytest.mark.parametrize(("text", "labels"), LABELLED)
def test_licences_of_labelled_sentences(text, labels):
    assert {d.label for d in licenses.Scanner().scan(text)[2]} == labels


def _greedy(word: bytes, first: set[bytes], later: set[bytes]) -> int:
    count, pieces = 0, first
    while word:
        size = next((k for k in range(len(word), 0, -1) if word[:k] in pieces), 0)
        if not size:
            return word_pieces.UNKNOWN
        word, count, pieces = word[size:], count + 1, later
    return count


def test_piece_counts_equal_the_greedy_search():
    rng = random.Random(1)
    for _ in range(500):
        first, later = ({bytes(rng.choices(b"abc", k=rng.randrange(1, 5))) for _ in range(6)} for _ in range(2))
        counter = word_pieces.PieceCounter(first, later)
        for _ in range(10):
            word = bytes(rng.choices(b"abc", k=rng.randrange(9)))
            assert counter.count(word) == _greedy(word, first, later)


def test_leaks_with_other_numbers_and_names(spark, odd_docs, no_docs):
    question = "Then Tom has 7 kg of apples and gives 3 of them to her friend, so how many apples has {} left over now?"
    # Made-up documents: a copy with other slots, one whose slots contradict each other, and others.
    docs = spark.createDataFrame(
        [(1, "Intro. " + question.format("Tom").replace("Tom", "Anna").replace("7", "12") + " The end."), (2, "nothing in common with it"),
         (3, None), (None, question.format("Tom"))], "doc_id long, text string")
    items = spark.createDataFrame([(9, question.format("Tom")), (9, question.format("Tom")), (8, None), (7, "two words")], "item_id long, text string")
    found = {r.doc_id: (r.item_id, r.changed) for r in decontamination.leaks(docs, items).collect()}
    assert found == {1: (9, 2), None: (9, 0)}
    assert {r.doc_id for r in decontamination.drop_leaks(docs, items).collect()} == {2, 3}
    assert decontamination.leaks(docs, items, broadcast_windows=0).count() == 2
    assert decontamination.drop_leaks(odd_docs, items).count() == odd_docs.count()
    assert decontamination.drop_leaks(no_docs, items).count() == 0


def _leaked(spark, item, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r.doc_id: r.changed for r in decontamination.leaks(docs, items).collect()}


def test_leaks_behind_sentences_of_the_same_form(spark):
    # Made-up question.
    item = ("Last week Tom lent his red bike to a friend, and the friend gave the old bike of Kim "
            "to Ben before he brought the red bike back to Tom again.")
    before = "Last week Sam lent his red bike to a friend, and the friend gave the old bike of Lea to Jim. "
    assert _leaked(spark, item, before + item, before * 3 + item + " " + before, before) == {0: 0, 1: 0}


def test_leaks_in_other_case_and_white_space(spark):
    # Made-up question.
    item = "On Monday morning Tom walks 5 km to the old school where he meets Anna and they read two books again."
    assert _leaked(spark, item, item.lower(), item.upper(), item.replace(" Tom", "\nTom").replace(" Anna", "\n Anna").replace("5 km", "5\nkm"),
                   item.lower().replace("5 km", "7 km")) == {0: 0, 1: 0, 2: 0, 3: 1}


def test_leaks_with_names_that_begin_sentences_and_whole_numbers(spark):
    # Made-up questions.
    item = "Tom has 5 red apples in his bag. Tom gives Anna 3 of them. Tom then buys 1,200 more for 3.50 dollars. How many apples does Tom have?"
    other = item.replace("Tom", "Ben").replace("Anna", "Lea").replace("1,200", "90").replace("3.50", "12")
    assert _leaked(spark, item, other) == {0: 4}


@pytest.mark.parametrize(("item", "other"), [
    ("Der Hund schläft in dem Haus neben der Katze.", "Der Vogel schläft in dem Baum neben der Blume."),
    ("Tom Fox met Ann Ray in Oslo.", "Sam Lee met Sam Lee in Rome."),
    ("Große Hunde jagen gern kleine Katzen und alte Mäuse.", "Große Vögel jagen gern kleine Fliegen und alte Käfer."),
    ("Then Ann saw Tom near Oslo and Ben near Rome.", "Then Lea saw Jim near Bonn and Kim near Bern."),
])
def test_sentences_of_the_same_form_are_no_leaks(spark, item, other):
    assert _leaked(spark, item, other, f"Before it. {item} After it.") == {1: 0}


def test_different_names_stay_different(spark):
    # Made-up question; in the second text, both names became one.
    item = "Tom has 5 apples and Ann has 3 apples. Then Tom gives Ann 2 apples, so how many apples do Tom and Ann have now?"
    assert _leaked(spark, item, item.replace("Tom", "Ben").replace("Ann", "Lea"), item.replace("Tom", "Ben").replace("Ann", "Ben")) == {0: 2}


def test_leaks_of_short_items_within_texts(spark):
    texts = ["We asked them: who wrote Don Quixote? Nobody knew the answer.", "Question: What is the capital of France? It is Paris.",
             "We asked them: who wrote Moby Dick? Nobody knew.", "Who wrote Don Quixote?"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Who wrote Don Quixote?"), (2, "What is the capital of France?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(docs, items).collect()} == {(0, 1), (1, 2), (3, 1)}
