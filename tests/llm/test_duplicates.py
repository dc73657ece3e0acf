"""Exact and near duplicates against brute force."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import numpy as np
import pytest
import xxhash

from tests.helpers import normalize, spark_rows
from viewtally.llm import exact_dedup, simhash


def test_exact_duplicates_match_the_sql(spark, sf001):

    want = duckdb.connect().execute(
        exact_dedup.EXACT_DUPLICATES_SQL.replace("FROM documents", f"FROM '{sf001}/documents.parquet'")
    ).fetchall()
    _, got = spark_rows(exact_dedup.exact_duplicates(spark, sf001))
    assert normalize(got) == normalize(want)


def test_one_row_of_each_text_stays(odd_docs):
    found = exact_dedup.deduplicate(odd_docs, exact_dedup.new_index_name()).collect()
    assert len(found) == odd_docs.count()
    kept = Counter(bytes(r.row_digest) for r in found if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len({bytes(r.row_digest) for r in found})
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    assert (by_id[1].keep_id, by_id[1].group_size) == (2, 3)
    assert by_id[3].keep_id == 4  # null and empty texts are equal
    out = exact_dedup.drop_duplicates(odd_docs)
    assert out.columns == odd_docs.columns and out.count() == len(kept)


def test_later_batches_are_held_against_the_index(spark):
    index = exact_dedup.new_index_name()
    first = spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string")
    later = spark.createDataFrame([(9, "a"), (8, "c")], "doc_id long, text string")
    exact_dedup.deduplicate(first, index)
    for _ in range(2):  # a batch that runs again decides the same
        assert {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.deduplicate(later, index).collect()} == {(9, 1, False), (8, 8, True)}
    assert spark.table(index).count() == 3


def test_texts_of_an_earlier_delivery_do_not_stay_again(spark):
    index = exact_dedup.new_index_name()
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (4, None), (2, "")], "doc_id long, text string")

    def kept(load: str) -> list:
        return sorted((str(r.doc_id), r.text) for r in exact_dedup.drop_duplicates(docs, index, load).collect())

    want = [("3", "b"), ("4", None), ("None", "a")]
    assert [kept("monday"), kept("monday"), kept("tuesday")] == [want, want, []]


def test_later_batches_of_a_run_meet_the_anti_join(spark):
    # more than one batch: the upper ids are indexed before the lower ones come
    docs = spark.range(100).selectExpr("id AS doc_id", "concat('text ', id % 7) AS text")
    for batches in (1, 2, 5):
        index = exact_dedup.new_index_name()
        found = exact_dedup.deduplicate(docs, index, batches=batches).collect()
        assert {r.doc_id for r in found if r.kept} == set(range(93, 100))
        assert all(r.keep_id % 7 == r.doc_id % 7 and r.keep_id >= 93 for r in found) and spark.table(index).count() == 7
    before = {t.name for t in spark.catalog.listTables()}
    exact_dedup.drop_duplicates(docs).count()
    assert {t.name for t in spark.catalog.listTables()} == before


def _print(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one two", "É été A b C d", "a b c " * 50])
def test_fingerprint_of_small_texts(text):
    assert simhash.fingerprint(text) == _print(text)


def _classes(prints: list[int]) -> list[int]:
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


@pytest.mark.parametrize("crowd", [simhash.CROWD, 2])
def test_links_connect_what_all_pairs_connect(spark, crowd):
    # Made-up fingerprints around a few centres; the low limit sends them through the finer blocks.
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(20)}
    for centre in list(prints)[:4]:
        prints |= {centre ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 5))) % (1 << 64) for _ in range(12)}
    prints = sorted(prints)
    frame = spark.createDataFrame([(int(np.uint64(p).astype("i8")),) for p in prints], "fp long")
    at = {int(np.uint64(p).astype("i8")): i for i, p in enumerate(prints)}
    found = [(at[r.a], at[r.b]) for r in simhash.links(frame, crowd=crowd).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in found)
    linked = list(range(len(prints)))
    for _ in prints:
        for a, b in found:
            linked[a] = linked[b] = min(linked[a], linked[b])
    assert linked == _classes(prints)


def test_near_duplicate_components(spark, odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.component_id for r in rows if r.doc_id in (1, 2)} == {1}
    assert {r.component_id for r in rows if r.fp == 0} == {3}
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len({r.group for r in rows})
    assert simhash.drop_near_duplicates(no_docs).count() == 0
    assert exact_dedup.drop_duplicates(no_docs).count() == 0
