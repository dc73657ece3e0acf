"""Cleaning a corpus for training, stage by stage.

Each stage takes (spark, docs, base_dir) and returns a DataFrame, which is
written and read again as the next stage's documents. All stages but the last
keep the columns of ``documents``; the last one adds the tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtally.llm import byte_bpe, decontamination, exact_dedup, language, simhash
from viewtally.llm.rows import read_table
from viewtally.session import write_once


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops texts without letters and those in none of the labelled languages."""
    return language.drop_unknown(docs)


def first_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def first_versions(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, read_table(spark, base_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Adds token counts and the digests of ids and decoded text."""
    return byte_bpe.token_digests(docs, byte_bpe.ranks_file())


STAGES = [
    ("language", known_language),
    ("exact copies", first_copies),
    ("near copies", first_versions),
    ("benchmark leaks", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
