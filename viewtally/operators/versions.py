"""Record versions: choosing one row per record id.

A record id can arrive several times: exact re-deliveries and corrected
re-sends. ``latest_versions`` keeps the newest version of every id,
``first_arrivals`` the earliest. Both are one aggregation with ``max`` / ``min``
over a struct that begins with the ordering columns and holds the whole row, so
that each value is shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_COLUMNS = ("_id", "file_name", "ingest_ts", "Contract", "Mac", "AppName", "TotalDuration")

# Order of versions of a record: by arrival time, then the tie-breakers.
VERSION_ORDER = ("ingest_ts", "file_name", "TotalDuration", "Contract", "AppName", "Mac")


def version_row(columns: Sequence[str], key: str = "_id", order: Sequence[str] = VERSION_ORDER) -> Column:
    """A record without its key as one struct that sorts by ``order``."""
    return F.struct(*order, *[c for c in columns if c != key and c not in order])


def _pick(records: DataFrame, key: str, order: Sequence[str], latest: bool) -> DataFrame:
    row = version_row(records.columns, key, order)
    chosen = F.max(row) if latest else F.min(row)
    cols = [c for c in records.columns if c != key]
    return records.groupBy(key).agg(chosen.alias("__row")).select(key, *[F.col(f"__row.{c}").alias(c) for c in cols])


def latest_versions(records: DataFrame, key: str = "_id", order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per id: the greatest by ``order`` (nulls lowest)."""
    return _pick(records, key, order, latest=True)


def first_arrivals(records: DataFrame, key: str = "_id", order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """One row per id: the smallest by ``order`` (nulls lowest)."""
    return _pick(records, key, order, latest=False)
