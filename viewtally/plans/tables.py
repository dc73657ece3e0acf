"""Jobs that keep tables between runs: the daily stacked table, the record
table merged by id, and the period report's CSV export.

Tables live under a folder the caller names, or under a fresh folder of the
session's checkpoint folder. Every write goes through Spark's commit protocol,
so a failed run leaves the previous state readable.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.categories import Categories
from ..functions.days import day_key, days_in_range, parse_day_key, range_filter
from ..operators import reports as ops
from ..operators.versions import RECORD_COLUMNS, latest_versions
from ..session import fresh_dir
from ..sources.csv_export import read_csv, write_csv
from ..sources.day_tables import next_version, read_days, replace_days
from ..sources.tables import read_categories, read_log
from .common import DEFAULT_END, DEFAULT_START, LOG_CTE
from .ingest import REPORT_SCHEMA
from .reports import MissingDaysError, report_period

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
        T.StructField("Contract", T.StringType()),
        T.StructField("Mac", T.StringType()),
        T.StructField("AppName", T.StringType()),
        T.StructField("TotalDuration", T.LongType()),
    ]
)

STACKED_SCHEMA = T.StructType([T.StructField("log_date", T.DateType()), *REPORT_SCHEMA.fields])


def append_day(log: DataFrame, cats: Categories, day: str, target: str) -> None:
    """Compute one day's stacked rows and replace that day in the target table.

    The day changes all at once (see ``sources.day_tables``), other days are
    untouched, and rerunning a day replaces it instead of doubling it. A day
    without any log rows fails the run and leaves the table as it was.
    """
    day_log = range_filter(log, day, day)
    if day_log.select("log_date").isEmpty():
        raise MissingDaysError([parse_day_key(day)])
    rows = ops.stacked_report(cats.apply(day_log), cats.spec, keep_day=True)
    version = next_version(log.sparkSession, target)
    days = log.sparkSession.range(1).select(F.lit(parse_day_key(day)).alias("log_date"), F.lit(version).alias("version"))
    replace_days(rows, days, target)


def read_stacked_table(spark: SparkSession, target: str) -> DataFrame:
    return read_days(spark, target, STACKED_SCHEMA)


def append_day_to_stacked(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END, reruns: tuple[str, ...] = ("20250630", "20250615"),
                          target: str | None = None) -> DataFrame:
    """Daily incremental runs over a range, in date order, then some reruns.

    Returns the kept table after the last run; it equals the stacked report
    with days over the whole range.
    """
    target = target or fresh_dir(spark, "stacked")
    log = read_log(spark, base_dir)
    cats = read_categories(spark, base_dir)
    for day in [day_key(d) for d in days_in_range(start, end)] + list(reruns):
        append_day(log, cats, day, target)
    return read_stacked_table(spark, target)


def _names(spark: SparkSession, folder: str, key: str) -> list[str]:
    """Values of the ``key=<value>`` sub-folders of ``folder`` that hold files."""
    try:
        # with the schema given, no job opens files only to find it
        files = spark.read.schema(RECORDS_SCHEMA).parquet(folder).inputFiles()
    except AnalysisException:
        return []
    found = {part.split("=", 1)[1] for f in files for part in f.split("/") if part.startswith(f"{key}=")}
    return sorted(found)


def _new_delta_name() -> str:
    """Time-ordered, unique name of a merge's delta folder."""
    return f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def _record_rows(spark: SparkSession, root: str, upto: str | None = None) -> DataFrame:
    """Rows of the newest compacted base plus the deltas written after it
    (up to ``upto`` when given); several rows may share an id."""
    bases = _names(spark, f"{root}/bases", "base")
    base = bases[-1] if bases else None
    deltas = [d for d in _names(spark, f"{root}/deltas", "delta")
              if (base is None or d > base) and (upto is None or d <= upto)]
    paths = ([f"{root}/bases/base={base}"] if base else []) + [f"{root}/deltas/delta={d}" for d in deltas]
    if not paths:
        return spark.createDataFrame([], RECORDS_SCHEMA)
    return spark.read.schema(RECORDS_SCHEMA).parquet(*paths).select(*RECORD_COLUMNS)


def current_records(spark: SparkSession, root: str) -> DataFrame:
    """The table merged by id at ``root``: the latest version of every record."""
    return latest_versions(_record_rows(spark, root))


def merge_by_id(spark: SparkSession, incoming: DataFrame, root: str) -> DataFrame:
    """Merge records into the table at ``root``, keeping the latest version per id.

    A merge only appends its rows, as a new delta folder
    ``root/deltas/delta=<time>-<id>``, so its cost follows the input, not the
    table. Reading picks the latest version of each id over the newest
    compacted base and the deltas after it (see :func:`compact_records`).
    Versions are ranked by their content (arrival time, then tie-breakers), so
    the result does not depend on the order or batching of merges, and
    merging the same rows again changes nothing. Merges and compactions of one
    table are expected to run one at a time.
    """
    name = _new_delta_name()
    bases = _names(spark, f"{root}/bases", "base")
    if bases and name <= bases[-1]:
        # The clock is behind the newest base; sort the delta after it anyway.
        name = f"{bases[-1]}+{uuid.uuid4().hex[:8]}"
    incoming.select(*RECORD_COLUMNS).write.mode("errorifexists").option("compression", "zstd").parquet(f"{root}/deltas/delta={name}")
    return current_records(spark, root)


def compact_records(spark: SparkSession, root: str) -> str | None:
    """Fold the deltas written so far into a new base holding one row per id.

    The base is named after the last delta it folds; readers use the newest
    base and only the deltas after it. Nothing is deleted. Returns the base
    name, or None when there is nothing new to fold.
    """
    deltas = _names(spark, f"{root}/deltas", "delta")
    bases = _names(spark, f"{root}/bases", "base")
    if not deltas or (bases and bases[-1] >= deltas[-1]):
        return None
    upto = deltas[-1]
    latest_versions(_record_rows(spark, root, upto)).write.mode("errorifexists").option("compression", "zstd").parquet(
        f"{root}/bases/base={upto}")
    return upto


def upsert_log_records(spark: SparkSession, base_dir: str, root: str | None = None,
                       start: str | None = None, end: str | None = None) -> DataFrame:
    """Merge the log rows of a day range (all days by default) into the table
    keyed by record id at ``root`` (a fresh folder when not given), keeping the
    latest version of every id. Returns the table after the merge."""
    root = root or fresh_dir(spark, "records-by-id")
    log = read_log(spark, base_dir)
    if start is not None or end is not None:
        log = range_filter(log, start or end, end or start)
    return merge_by_id(spark, log, root)


def export_period_csv(spark: SparkSession, base_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write the period report as one CSV file with a header and read it back."""
    target = target or fresh_dir(spark, "period-csv")
    write_csv(report_period(spark, base_dir, start, end), target, mode)
    return read_csv(spark, target, REPORT_SCHEMA)


# Reference SQL (DuckDB): the newest version of every record id.
UPSERT_LOG_RECORDS_SQL = "WITH " + LOG_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY _id ORDER BY ingest_ts DESC NULLS LAST, file_name DESC NULLS LAST,
    TotalDuration DESC NULLS LAST, Contract DESC NULLS LAST, AppName DESC NULLS LAST, Mac DESC NULLS LAST) AS rn
  FROM log
)
SELECT _id, file_name, ingest_ts, Contract, Mac, AppName, TotalDuration FROM ranked WHERE rn = 1
"""
