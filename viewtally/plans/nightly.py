"""The nightly run: load the day files that are not in yet, then renew the
daily report for the days they belong to.

It can stop anywhere and be started again. Records count only once their
file's load is committed in the ledger, and a day's report is renewed whenever
a load of that day is newer than the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.categories import Categories, CategorySpec
from ..functions.days import day_file_date
from ..operators import ingest as ing
from ..operators import reports as ops
from ..session import write_once
from ..sources.day_tables import current_versions, read_days, replace_days
from .ingest import loaded_records, resume_loads


def daily_report_schema(spec: CategorySpec) -> T.StructType:
    return T.StructType([T.StructField("log_date", T.DateType()), *ops.report_schema(spec).fields])


def refresh_daily_report(spark: SparkSession, cats: Categories, ledger_path: str, records_path: str,
                         report_path: str) -> None:
    """Rebuild the report of each day that has a committed load newer than its report."""
    loads = ing.committed_loads(spark.read.parquet(ledger_path))
    latest = (
        loads.select(day_file_date(F.col("file_path")).alias("log_date"), "run_id")
        .where(F.col("log_date").isNotNull())
        .groupBy("log_date")
        .agg(F.max("run_id").alias("version"))
    )
    built = current_versions(spark, report_path).select("log_date", F.col("version").alias("built"))
    stale = latest.join(built, "log_date", "left").where(F.col("built").isNull() | (F.col("version") > F.col("built")))
    stale = write_once(stale.select("log_date", "version"), "stale-days")
    if stale.isEmpty():
        return
    # One row per calendar day, so the broadcast side is always small.
    records = loaded_records(spark, ledger_path, records_path).join(
        F.broadcast(stale.select("log_date")), "log_date", "left_semi")
    replace_days(ops.stacked_report(cats.apply(records), cats.spec, keep_day=True), stale, report_path)


def load_and_report(spark: SparkSession, listing: DataFrame, lines: DataFrame, cats: Categories, ledger_path: str,
                    records_path: str, report_path: str, now: dt.datetime | None = None) -> DataFrame:
    """One nightly run over the landed files.

    Returns the daily report after the run; ``refreshed`` marks the days of
    which this run loaded a file.
    """
    loaded = resume_loads(spark, listing, lines, ledger_path, records_path, now)
    refresh_daily_report(spark, cats, ledger_path, records_path, report_path)
    report = read_days(spark, report_path, daily_report_schema(cats.spec))
    days = loaded.select("log_date").distinct().withColumn("refreshed", F.lit(True))
    return report.join(F.broadcast(days), "log_date", "left").withColumn(
        "refreshed", F.coalesce("refreshed", F.lit(False)))
