"""Alerts for contracts from which nothing arrives any more.

A contract's arrivals are a session as long as none comes over seven days after
the one before. Spark keeps one open session per contract in its state and
passes it on when the stream has gone seven days beyond its last arrival, so an
alert doesn't wait for the contract's next row. Arrivals are first reduced to
spans without a silence, so that a contract with many rows is a few spans by the
time it meets its state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..sources.tables import VIEW_LOG_SCHEMA, flatten_log
from .jobs import start_query, batch_writer, read_stream

SILENCE = dt.timedelta(days=7)
_MICROS = SILENCE // dt.timedelta(microseconds=1)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        rows = rows.sort_values(["Contract", "seen"])
        begins = (rows["Contract"] != rows["Contract"].shift()) | (rows["seen"].diff() > _MICROS)
        yield rows.groupby(begins.cumsum()).agg(Contract=("Contract", "first"), first=("seen", "min"), last=("seen", "max"))


def silence_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Write an alert for each silence of over seven days (to the millisecond), once.

    Files must land in the order of arrival; how many make a batch doesn't
    matter. A contract that returns and falls silent again gets another alert.
    The state holds one row for each contract heard from in the last seven days.
    """
    log = flatten_log(read_stream(spark, source_dir, VIEW_LOG_SCHEMA, max_files_per_trigger))
    seen = F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, ingest_ts)")
    spans = log.where("Contract IS NOT NULL AND ingest_ts IS NOT NULL").select("Contract", seen.alias("seen")).mapInPandas(
        _spans, "Contract string, first bigint, last bigint")
    # a session ends where an arrival would no longer belong to it: a microsecond after seven days
    lasts = F.make_interval(secs=((F.col("last") - F.col("begin") + _MICROS + 1) / F.lit(1_000_000)).cast("decimal(18,6)"))
    # a span's last arrival is a row too, since the newest row tells how far the stream has come
    begins = spans.select("Contract", "last", F.explode(F.array_distinct(F.array("first", "last"))).alias("begin"))
    sessions = begins.withColumn("at", F.timestamp_micros("begin")).withWatermark("at", "0 milliseconds")
    alerts = sessions.groupBy("Contract", F.session_window("at", lasts)).agg(F.max("last").alias("last"))
    last = F.expr(f"timestampadd(MICROSECOND, last, {_EPOCH})")
    rows = alerts.select("Contract", last.alias("last_seen"), (last + F.expr(f"INTERVAL {SILENCE.days} DAYS")).alias("alert_at"))
    return start_query(rows, batch_writer(target), checkpoint, "append", available_now, "silent_contracts")


def current_alerts(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select("Contract", "last_seen", "alert_at")


# Reference SQL (DuckDB) of the alerts of a whole log.
SILENT_CONTRACTS_SQL = """
WITH seen AS (
  SELECT _source.Contract AS Contract, ingest_ts AS last_seen,
         coalesce(lead(ingest_ts) OVER (PARTITION BY _source.Contract ORDER BY ingest_ts), (SELECT max(ingest_ts) FROM view_log)) AS next
  FROM view_log WHERE _source.Contract IS NOT NULL
)
SELECT Contract, last_seen, last_seen + INTERVAL 7 DAY AS alert_at FROM seen WHERE next > last_seen + INTERVAL 7 DAY
"""
