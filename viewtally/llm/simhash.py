"""Near duplicates by SimHash fingerprints.

A fingerprint has a bit for each bit of the shingles' 64-bit hashes, set if
over half of them set it. Two fingerprints that differ in three bits at most
agree in at least two of five blocks, so those that share two blocks are
compared and linked, and linked documents form a component. Equal fingerprints
are one node from the start. What is gathered for one comparison has a proven
bound: crowded blocks are split again, so finely that few fingerprints fit in.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.graph import components
from ..session import write_once
from .rows import ROW_KEY, join_groups, keep_rows, read_table, row_key, text_of

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

# Fingerprints compared at once; blocks with more are split again.
CROWD = 16384

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as an unsigned number.

    Words are runs between ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; without any word it is 0.
    """
    tokens = text.encode().translate(_LOWER).split()
    if not tokens:
        return 0
    words = min(words, len(tokens))
    count = len(tokens) - words + 1
    shingles = map(b" ".join, zip(*[tokens[i:] for i in range(words)], strict=False))
    ones = np.zeros(64, "i8")
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in shingles)
    for start in range(0, count, _HASHES_AT_ONCE):
        part = np.fromiter(hashes, "<u8", min(_HASHES_AT_ONCE, count - start))
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], "u8").view("i8"))

    return of


def _block_keys(width: int, free: int) -> list[int]:
    """Masks that leave out any ``free`` of the blocks of ``width`` bits, as signed numbers."""
    blocks = [sum(1 << b for b in range(lo, min(64, lo + width))) for lo in range(0, 64, width)]
    return [int(np.uint64(sum(kept)).astype("i8")) for kept in combinations(blocks, len(blocks) - free)]


def _forest(prints: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever pairs within ``bits`` connect, without all the pairs."""
    rest, links = np.unique(np.asarray(prints, "i8")).view("u8"), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= bits
            if near.any():
                links += [(int(at.astype("i8")), int(x)) for x in rest[near].view("i8")]
                reached += list(rest[near])
                rest = rest[~near]
    return links


def _linked(bits: int):
    @F.pandas_udf("array<struct<a: bigint, b: bigint>>")
    def of(groups: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _forest(g, bits)] for g in groups])

    return of


def links(prints: DataFrame, bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``fp``) that differ in
    at most ``bits`` bits; they connect all that such pairs connect."""

    def keyed(frame: DataFrame, width: int) -> DataFrame:
        masks = F.array(*[F.lit(m) for m in _block_keys(width, bits)])
        return frame.select("fp", F.posexplode(masks).alias("block", "mask")).select(
            "fp", "block", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
        )

    # bits + 2 blocks, of which any two untouched ones make a key
    wide = keyed(prints, -(-64 // (bits + 2)))
    sizes = wide.groupBy("block", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = write_once(sizes, "block-sizes")
    shared = wide.join(sizes.where(F.col("n") <= crowd), ["block", "key"])
    crowded = wide.join(sizes.where(F.col("n") > crowd), ["block", "key"], "left_semi").select("fp").distinct()
    # blocks of five bits: what a key leaves open is at most 5 * bits bits
    narrow = keyed(crowded, 5)
    gathered = shared.select("fp", "block", "key").unionAll(narrow.withColumn("block", -1 - F.col("block")))
    groups = gathered.groupBy("block", "key").agg(F.collect_list("fp").alias("group")).where(F.size("group") > 1)
    return groups.select(F.explode(_linked(bits)("group")).alias("link")).select("link.a", "link.b")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per document: the id, ROW_KEY, ``fp`` (signed), ``group``
    (a fingerprint that stands for the component) and ``component_id`` (its
    smallest id; null if it has none). Null texts count as empty; all texts
    without words share the fingerprint 0.
    """
    prints = _fingerprints(words)(text_of(text_column))
    rows = write_once(
        docs.select(F.col(id_column).alias("id"), *row_key(id_column, text_column), prints.alias("fp")), "fingerprints"
    )
    distinct = write_once(rows.groupBy("fp").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("n")), "distinct")
    found = components(links(distinct.select("fp"), bits))
    grouped = distinct.join(found, distinct["fp"] == found["node"], "left").select(
        "fp", "low", "n", F.coalesce("component", "fp").alias("group")
    )
    lowest = grouped.groupBy("group").agg(F.min("low").alias("component_id"))
    named = write_once(grouped.join(lowest, "group").select("fp", "n", "group", "component_id"), "groups")
    return join_groups(rows, named, "fp", "n", rows.count()).select(
        F.col("id").alias(id_column), *ROW_KEY, "fp", "group", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS) -> DataFrame:
    """One document of each component, that with the smallest id, with all its columns."""
    found = near_duplicates(docs, words, bits)
    first = found.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY)).alias("first"))
    return keep_rows(docs, first.select("first.*"))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate component of each of ``documents``."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
