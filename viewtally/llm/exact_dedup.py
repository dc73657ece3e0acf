"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by the SHA-256 of the text, with the
id that was kept for each. Documents come in batches, greatest ids first. A
batch is grouped by digest, its groups go through a sort-merge anti-join with
the index, and what is new is appended. Documents that are sent again find their
own entries, and the decision is the same.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import write_once
from .rows import ROW_KEY, join_groups, keep_rows, read_table, row_key

BUCKETS = 64


def new_index_name() -> str:
    return f"text_digests_{uuid.uuid4().hex[:12]}"


def _add(entries: DataFrame, index: str, buckets: int) -> None:
    entries.repartition(buckets, ROW_KEY[1]).write.bucketBy(buckets, ROW_KEY[1]).sortBy(ROW_KEY[1]).format("parquet").mode(
        "append"
    ).saveAsTable(index)


def deduplicate(docs: DataFrame, index: str, load: str = "", id_column: str = "doc_id", text_column: str = "text",
                buckets: int = BUCKETS, batches: int = 2) -> DataFrame:
    """Decide which documents stay, and append the new texts to the index.

    ``index`` names a table of the session's catalog, made when it is first
    used. ``load`` names this delivery of documents: what an earlier one has
    kept doesn't stay again in a later one, not even with the same id or none.
    Sent again under its name, a delivery gets the same decisions.

    Returns one row per document: the id (a number), ROW_KEY, ``keep_id`` (the largest id
    of the first delivery that held the text), ``group_size`` (rows of this delivery
    with the text) and ``kept``. Null texts count as empty ones. Of repeated
    rows with one id and text a single one is kept; if all ids of a text are
    null, so is ``keep_id``, and one row stays. No documents give no rows.
    """
    spark, digest = docs.sparkSession, ROW_KEY[1]
    keyed = docs.select(F.col(id_column).alias("id"), *row_key(id_column, text_column), F.monotonically_increasing_id().alias("place"))
    rows = write_once(keyed, "digests")
    last = F.max(F.struct("id", "place")).alias("last")
    groups = write_once(rows.groupBy(digest).agg(last, F.count(F.lit(1)).alias("group_size")), "groups")

    entries = rows.select(digest, F.col("id").alias("keep_id"), F.lit(load).alias("load"))
    if not spark.catalog.tableExists(index):
        _add(entries.limit(0), index, buckets)
    bounds = rows.select(F.percentile_approx("id", [k / batches for k in range(1, batches)])).first()[0] if batches > 1 else None
    above = F.lit(False)
    for bound in [*sorted(set(bounds or []), reverse=True), None]:
        here = F.lit(True) if bound is None else F.coalesce(F.col("keep_id") > bound, F.lit(False))
        batch = entries.where(here & ~above).groupBy(digest, "load").agg(F.max("keep_id").alias("keep_id")).select(*entries.columns)
        new = batch.join(spark.table(index).hint("merge"), digest, "left_anti")
        _add(write_once(new, "new-digests"), index, buckets)
        above = here

    found = write_once(groups.join(spark.table(index).hint("merge"), digest), "found")
    stays = (F.col("place") == F.col("last.place")) & F.col("last.id").eqNullSafe(F.col("keep_id")) & (F.col("load") == load)
    return join_groups(rows, found, digest, "group_size", rows.count()).select(
        F.col("id").alias(id_column), *ROW_KEY, "keep_id", "group_size", stays.alias("kept")
    )


def _once(docs: DataFrame) -> DataFrame:
    """Decide with an index that nobody needs afterwards."""
    index = new_index_name()
    found = deduplicate(docs, index)
    docs.sparkSession.sql(f"DROP TABLE {index}")  # what was found is written elsewhere
    return found


def drop_duplicates(docs: DataFrame, index: str | None = None, load: str = "") -> DataFrame:
    """The documents that stay, with all their columns; held against ``index``, if given."""
    found = deduplicate(docs, index, load) if index else _once(docs)
    return keep_rows(docs, found.where("kept"))


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of ``documents`` repeat a text, and which of each group stays."""
    found = _once(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex(ROW_KEY[1])).alias("text_sha256"))


# Reference SQL (DuckDB) of exact_duplicates for tables without repeated rows.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
  doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
