"""Structured Streaming jobs over landed log files.

Every job reads a folder of parquet files as a file stream with a declared
schema, keeps its progress (processed files, offsets, aggregation state) in a
checkpoint folder, and writes its output table through ``foreachBatch``: each
micro-batch lands in its own ``batch_id=<n>`` sub-folder, written in overwrite
mode. A batch that is replayed after a failure therefore replaces its own
earlier attempt instead of adding to it, which with the checkpointed offsets
makes every sink exactly-once. Readers fold the batch folders into the
current table (``current_*`` functions).

Aggregating jobs emit in update mode: a batch holds the new value of every key
it touched, so the current table is the last value written per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.categories import Categories
from ..operators import ingest as ing
from ..operators.reports import report_measures
from ..operators.versions import RECORD_COLUMNS, version_row
from ..sources.tables import LOG_LINES_SCHEMA, VIEW_LOG_SCHEMA, flatten_log

BATCH_COLUMN = "batch_id"

# Arrival of the newest record behind a row of the daily report.
NEWEST = "newest_arrival"

# Snapshots of an output folder ``<target>`` live in ``<target>__snapshots/upto=<n>``.
SNAPSHOTS_SUFFIX = "__snapshots"

# A record counts in the daily report only if it arrives before midnight at
# the start of the third day after its own day ended, i.e. before log_date + 3.
LATENESS_DAYS = 3


def read_stream(spark: SparkSession, source_dir: str, schema, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def batch_writer(target: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function writing each batch to ``target/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare is not None else batch
        out.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")

    return write


def start_query(df: DataFrame, writer, checkpoint: str, output_mode: str, available_now: bool,
           name: str) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.queryName(name).start()


def _latest_snapshot(spark: SparkSession, target: str) -> int | None:
    """Last batch folded into a snapshot of ``target`` (see :func:`compact`), if any."""
    try:
        files = spark.read.parquet(f"{target}{SNAPSHOTS_SUFFIX}").inputFiles()
    except AnalysisException:
        return None
    folded = {int(part.split("=", 1)[1]) for f in files for part in f.split("/") if part.startswith("upto=")}
    return max(folded) if folded else None


def _fold(spark: SparkSession, target: str, keys: Sequence[str], columns: Sequence[str],
          upto: int | None = None) -> DataFrame:
    updates = spark.read.parquet(target)
    if upto is not None:
        updates = updates.where(F.col(BATCH_COLUMN) <= upto)
    snapshot = _latest_snapshot(spark, target)
    if snapshot is not None:
        batch_type = updates.schema[BATCH_COLUMN].dataType
        folded = spark.read.parquet(f"{target}{SNAPSHOTS_SUFFIX}/upto={snapshot}").select(
            *columns, F.lit(snapshot).cast(batch_type).alias(BATCH_COLUMN))
        updates = updates.where(F.col(BATCH_COLUMN) > snapshot).select(*columns, BATCH_COLUMN).unionByName(folded)
    values = [c for c in columns if c not in keys]
    picked = updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__row")
    )
    return picked.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in columns])


def latest_per_key(spark: SparkSession, target: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The current table of an update-mode output: per key, the row of the last
    batch, starting from the latest snapshot when there is one."""
    return _fold(spark, target, keys, columns)


def compact(spark: SparkSession, target: str, keys: Sequence[str], columns: Sequence[str]) -> int | None:
    """Fold every batch written so far into a new snapshot next to ``target``.

    Readers then start from the snapshot and fold only later batches, so
    reading stays proportional to the table, not to the number of batches.
    Batch folders are left in place; the stream may keep running meanwhile.
    Returns the last batch folded, or None when nothing was written yet.
    """
    try:
        upto = spark.read.parquet(target).agg(F.max(BATCH_COLUMN)).first()[0]
    except AnalysisException:
        return None
    if upto is None or upto == _latest_snapshot(spark, target):
        return upto
    _fold(spark, target, keys, columns, upto).write.mode("errorifexists").parquet(
        f"{target}{SNAPSHOTS_SUFFIX}/upto={upto}")
    return upto


# ---------------------------------------------------------------- period report


def period_report_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                         cats: Categories, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Keep the period report of all records streamed so far.

    The running totals per contract live in Spark's state store under
    ``checkpoint``; each batch writes the new totals of the contracts it
    touched.
    """
    log = flatten_log(read_stream(spark, source_dir, VIEW_LOG_SCHEMA, max_files_per_trigger))
    report = cats.apply(log).groupBy("Contract").agg(*report_measures(cats.spec))
    return start_query(report, batch_writer(target), checkpoint, "update", available_now, "period_report")


def current_period_report(spark: SparkSession, target: str, cats: Categories) -> DataFrame:
    return latest_per_key(spark, target, ["Contract"], ["Contract", *cats.spec.report_columns])


def compact_period_report(spark: SparkSession, target: str, cats: Categories) -> int | None:
    return compact(spark, target, ["Contract"], ["Contract", *cats.spec.report_columns])


# ------------------------------------------------------- daily report, late drop


def is_late(log_date: Column, ingest_ts: Column, days: int = LATENESS_DAYS) -> Column:
    """True when a record arrived at or after midnight starting ``log_date + days``."""
    deadline = F.date_add(log_date, days).cast("timestamp_ntz")
    return F.coalesce(ingest_ts >= deadline, F.lit(False))


def daily_report_stream(spark: SparkSession, source_dir: str, target: str, late_target: str,
                        checkpoint: str, cats: Categories, max_files_per_trigger: int | None = None,
                        available_now: bool = True, lateness_days: int = LATENESS_DAYS) -> StreamingQuery:
    """Stacked daily report of on-time records, plus a side table of late ones.

    Late records (see :func:`is_late`) count nowhere in the report and go to
    ``late_target``. Each batch writes what its own rows add to each (day,
    contract); readers sum the batches. Nothing is kept in state and no row is
    dropped for the rows before it, so files may land in any order, and a row
    dated far ahead does no harm.
    """
    log = cats.apply(flatten_log(read_stream(spark, source_dir, VIEW_LOG_SCHEMA, max_files_per_trigger)))
    late = is_late(F.col("log_date"), F.col("ingest_ts"), lateness_days)

    def added(batch: DataFrame) -> DataFrame:
        newest = F.max("ingest_ts").alias(NEWEST)
        return batch.where(~late).groupBy("log_date", "Contract").agg(*report_measures(cats.spec), newest)

    write_report = batch_writer(target, added)
    write_late = batch_writer(late_target, lambda batch: batch.where(late).drop("Category"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_report(batch, batch_id)
        write_late(batch, batch_id)

    return start_query(log, write, checkpoint, "append", available_now, "daily_report")


def current_daily_report(spark: SparkSession, target: str, cats: Categories) -> DataFrame:
    """The report of all on-time records so far."""
    sums = [F.sum(c).cast("bigint").alias(c) for c in cats.spec.report_columns]
    return spark.read.parquet(target).groupBy("log_date", "Contract").agg(*sums)


def final_daily_report(spark: SparkSession, target: str, late_target: str, cats: Categories,
                       lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """The report of the days that are final: a record has arrived so late that
    one of theirs arriving now would be late."""
    arrivals = spark.read.parquet(target).select(NEWEST).union(spark.read.parquet(late_target).select("ingest_ts"))
    newest = arrivals.select(F.max(NEWEST)).scalar()
    return current_daily_report(spark, target, cats).where(is_late(F.col("log_date"), newest, lateness_days))


# ------------------------------------------------------------ dedupe by record id


def dedupe_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Pass the first arrival of every record id.

    The state store keeps, per id, the earliest row seen (by ingest time, then
    file name, duration, contract, app and device), so ids seen in earlier
    batches or before a restart are recognised. A batch writes the current
    first arrival of each id it touched.
    """
    log = flatten_log(read_stream(spark, source_dir, VIEW_LOG_SCHEMA, max_files_per_trigger))
    values = [c for c in RECORD_COLUMNS if c != "_id"]
    firsts = log.groupBy("_id").agg(F.min(version_row(RECORD_COLUMNS)).alias("__row")).select("_id", *[F.col(f"__row.{c}").alias(c) for c in values])
    return start_query(firsts, batch_writer(target), checkpoint, "update", available_now, "dedupe_by_id")


def current_first_arrivals(spark: SparkSession, target: str) -> DataFrame:
    return latest_per_key(spark, target, ["_id"], list(RECORD_COLUMNS))


# -------------------------------------------------------------- ingest of lines


def ingest_lines_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True
                        ) -> StreamingQuery:
    """Parse landed lines as their files arrive: records to ``target/records``,
    bad lines with their reason to ``target/quarantine``.

    The file source records every file it has taken in the checkpoint, so a
    restarted run never takes a file twice. Each batch is parsed once and
    persisted while both of its outputs are written.
    """
    lines = read_stream(spark, source_dir, LOG_LINES_SCHEMA, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = ing.parse_lines(batch).persist()
        try:
            ing.ingested_records(parsed).write.mode("overwrite").parquet(
                f"{target}/records/{BATCH_COLUMN}={batch_id}")
            ing.quarantine(parsed).write.mode("overwrite").parquet(
                f"{target}/quarantine/{BATCH_COLUMN}={batch_id}")
        finally:
            parsed.unpersist()

    return start_query(lines, write, checkpoint, "append", available_now, "ingest_lines")


INGEST_COLUMNS = ("file_path", "line_no", "log_date", "_id", "Contract", "Mac", "AppName", "TotalDuration", "bad")


def current_ingested_records(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/records").select(*INGEST_COLUMNS)


def current_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(f"{target}/quarantine").select("file_path", "line_no", "line", "reason")


# Reference SQL (DuckDB) of the final states. The daily report of on-time rows:
ON_TIME_DAILY_REPORT_SQL = """
WITH log AS (
  SELECT CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS log_date, ingest_ts,
         _source.Contract AS Contract, _source.AppName AS AppName, _source.TotalDuration AS TotalDuration
  FROM view_log
),
on_time AS (
  SELECT * FROM log WHERE NOT coalesce(ingest_ts >= CAST(log_date + INTERVAL 3 DAY AS TIMESTAMP), false)
),
c AS (SELECT on_time.*, cat.report_column FROM on_time LEFT JOIN app_catalog cat ON cat.app_code = on_time.AppName)
SELECT log_date, Contract,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE report_column = 'TVDuration'), 0) AS BIGINT) AS TVDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE report_column = 'MovieDuration'), 0) AS BIGINT) AS MovieDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE report_column = 'ChildDuration'), 0) AS BIGINT) AS ChildDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE report_column = 'SportDuration'), 0) AS BIGINT) AS SportDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE report_column = 'RelaxDuration'), 0) AS BIGINT) AS RelaxDuration
FROM c GROUP BY log_date, Contract
"""

# The first arrival of every record id.
FIRST_ARRIVALS_SQL = """
WITH ranked AS (
  SELECT _id, file_name, ingest_ts, _source.Contract AS Contract, _source.Mac AS Mac,
         _source.AppName AS AppName, _source.TotalDuration AS TotalDuration,
         row_number() OVER (PARTITION BY _id ORDER BY ingest_ts ASC NULLS FIRST, file_name ASC NULLS FIRST,
           _source.TotalDuration ASC NULLS FIRST, _source.Contract ASC NULLS FIRST,
           _source.AppName ASC NULLS FIRST, _source.Mac ASC NULLS FIRST) AS rn
  FROM view_log
)
SELECT _id, file_name, ingest_ts, Contract, Mac, AppName, TotalDuration FROM ranked WHERE rn = 1
"""
