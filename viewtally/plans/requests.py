"""Report-request jobs: validate the requests, expand their days, run them all."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.categories import OTHER_COLUMN
from ..operators import requests as req
from ..session import fresh_dir, write_once
from ..sources.tables import REPORT_REQUESTS, read_categories, read_log, read_table


def validate_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request with its normalized kind and days, first error and length."""
    return req.validate_report_requests(read_table(spark, base_dir, REPORT_REQUESTS))


def calendar_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every day key covered by a valid request."""
    return req.calendar_days(read_table(spark, base_dir, REPORT_REQUESTS))


def _daily(spark: SparkSession, base_dir: str) -> tuple[DataFrame, object]:
    cats = read_categories(spark, base_dir)
    return req.daily_contract_totals(cats.apply(read_log(spark, base_dir)), cats.spec), cats.spec


def report_request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request: 'ok' or why it cannot run (validation error, bad save mode,
    days without data)."""
    daily, _ = _daily(spark, base_dir)
    plan = req.request_plan(read_table(spark, base_dir, REPORT_REQUESTS))
    return req.request_outcomes(plan, daily)


def request_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report rows of every request that can run, all requests in one job (nothing written).

    Both the outcome check and the reports read the daily (day, contract)
    table; its aggregation appears twice in one plan, so Spark computes the
    exchange once and reuses it.
    """
    daily, spec = _daily(spark, base_dir)
    plan = req.request_plan(read_table(spark, base_dir, REPORT_REQUESTS))
    outcomes = req.request_outcomes(plan, daily)
    return req.run_requests(outcomes, daily, spec)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


ANSWERED = ("written", "replaced", "appended")


def _current_answers(spark: SparkSession, target: str) -> DataFrame:
    """Which results each request has now: those of the last run that wrote it
    anew, and what later runs appended."""
    outcomes = _read_or_none(spark, f"{target}/outcomes")
    if outcomes is None:
        return spark.createDataFrame([], "request_id bigint, kind string, start_date date, end_date date, result_id bigint, run string")
    anew = F.max(F.when(F.col("status") != "appended", F.col("run"))).over(Window.partitionBy("request_id"))
    answers = outcomes.where(F.col("status").isin(*ANSWERED)).withColumn("anew", anew)
    return answers.where("anew IS NULL OR run >= anew").select("request_id", "kind", "start_date", "end_date", "result_id", "run")


def run_report_requests(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Answer every report request into the kept tables under ``target`` and
    return the outcome of each request.

    The log is reduced once to its daily (day, contract) table, kept for the
    run as ``target/daily``; every later step reads it instead of the log. The
    rows of a single-day or stacked report are already there. Period reports
    are summed once for each different range, into ``target/period``. Last, the
    outcomes go to ``target/outcomes``, which tells where the report of each
    request is; a run that fails before has changed no report.

    ``overwrite`` replaces a request's earlier report, of whatever kind, ``append``
    adds to it, ``error`` (the default) and ``ignore`` write only when it has none
    yet, recorded as ``target_exists`` and ``ignored`` otherwise. Read the
    reports with :func:`read_request_reports`. Outcome columns: request_id,
    kind, start_date, end_date, save_mode, status, missing_days.
    """
    target = target or fresh_dir(spark, "report-requests")
    run = f"{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
    daily, spec = _daily(spark, base_dir)
    daily.write.mode("errorifexists").parquet(f"{target}/daily/run={run}")
    daily = spark.read.parquet(f"{target}/daily/run={run}")
    plan = req.request_plan(read_table(spark, base_dir, REPORT_REQUESTS))
    existing = _current_answers(spark, target).select("request_id", F.lit(True).alias("exists")).distinct()
    exists, mode = F.coalesce(F.col("exists"), F.lit(False)), F.col("save_mode")
    status = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(mode == "overwrite", F.lit("replaced"))
        .when(mode == "append", F.lit("appended"))
        .when(exists & (mode == "ignore"), F.lit("ignored"))
        .when(exists, F.lit("target_exists"))
        .otherwise(F.lit("written"))
    )
    summed = F.col("status").isin(*ANSWERED) & (F.col("kind") == "period")
    same_range = Window.partitionBy("start_date", "end_date")
    outcomes = req.request_outcomes(plan, daily).join(existing, "request_id", "left").withColumn("status", status).drop("exists")
    # one of the requests for a range stands for all of them
    outcomes = write_once(outcomes.withColumn("result_id", F.when(summed, F.min(F.when(summed, F.col("request_id"))).over(same_range))), "outcomes")

    ranges = outcomes.where("request_id = result_id").withColumn("status", F.lit("ok"))
    results = req.period_rows(ranges, daily, spec).withColumnRenamed("request_id", "result_id")
    # equal sums of a contract side by side take little room in the files
    measures = [c for c in daily.columns if c not in ("log_date", "Contract", OTHER_COLUMN)]
    results.sortWithinPartitions("Contract", *measures).write.mode("errorifexists").parquet(f"{target}/period/run={run}")
    outcomes.write.mode("errorifexists").parquet(f"{target}/outcomes/run={run}")
    return spark.read.parquet(f"{target}/outcomes/run={run}").drop("result_id")


def read_request_reports(spark: SparkSession, target: str,
                         max_broadcast_rows: int = req.MAX_BROADCAST_REQUEST_DAYS) -> DataFrame:
    """Every request's present report under ``target``: its rows of the daily
    table or its range's sums, from the run that answered it. The answers are
    broadcast after a size check, so the reports are joined where they lie.
    Columns: request_id, kind, log_date, Contract, the report columns, OtherDuration."""
    daily, period = (_read_or_none(spark, f"{target}/{name}") for name in ("daily", "period"))
    if daily is None or period is None:
        raise FileNotFoundError(f"no request reports under {target}")
    answers = _current_answers(spark, target)
    measures = [c for c in daily.columns if c not in ("log_date", "Contract", "run", OTHER_COLUMN)]
    days = answers.where("kind != 'period'").select(
        "request_id", "kind", "run", F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("log_date"))
    by_day = daily.join(req.bounded_broadcast(days, max_broadcast_rows), ["run", "log_date"]).select(
        "request_id", "kind", "log_date", "Contract", *measures,
        F.when(F.col("kind") == "single_day", F.col(OTHER_COLUMN)).alias(OTHER_COLUMN))
    wanted = answers.where("kind = 'period'").select("request_id", "run", "result_id")
    summed = period.join(req.bounded_broadcast(wanted, max_broadcast_rows), ["run", "result_id"])
    return by_day.unionByName(summed.select(*by_day.columns))


VALIDATE_REPORT_REQUESTS_SQL = r"""
WITH v AS (
  SELECT request_id,
    CASE WHEN lower(regexp_replace(report_kind, '^\s+|\s+$', '', 'g')) IN ('single_day', 'stacked', 'period')
         THEN lower(regexp_replace(report_kind, '^\s+|\s+$', '', 'g')) END AS kind,
    CASE WHEN regexp_matches(start_day, '^[0-9]{8}$') THEN CAST(try_strptime(start_day, '%Y%m%d') AS DATE) END
      AS start_date,
    CASE WHEN regexp_matches(end_day, '^[0-9]{8}$') THEN CAST(try_strptime(end_day, '%Y%m%d') AS DATE) END
      AS end_date
  FROM report_requests
),
e AS (
  SELECT *, CASE WHEN kind IS NULL THEN 'bad_kind' WHEN start_date IS NULL THEN 'bad_start'
                 WHEN end_date IS NULL THEN 'bad_end' WHEN start_date > end_date THEN 'reversed'
                 WHEN kind = 'single_day' AND start_date <> end_date THEN 'not_single_day' END AS error
  FROM v
)
SELECT request_id, kind, start_date, end_date, error, error IS NULL AS valid,
       CASE WHEN error IS NULL THEN CAST(date_diff('day', start_date, end_date) + 1 AS BIGINT) END AS n_days
FROM e
"""

CALENDAR_DAYS_SQL = "WITH r AS (" + VALIDATE_REPORT_REQUESTS_SQL + """)
SELECT request_id, CAST(d AS DATE) AS log_date, strftime(CAST(d AS DATE), '%Y%m%d') AS day_key
FROM r, generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY) g(d)
WHERE valid
"""

# Outcome of every request when the runner writes into a fresh target: the
# validation error, a bad save mode, days of the range without log rows, or
# the write it made.
REPORT_REQUEST_OUTCOMES_SQL = "WITH v AS (" + VALIDATE_REPORT_REQUESTS_SQL + r"""),
m AS (
  SELECT request_id,
         CASE WHEN save_mode IS NULL THEN 'error'
              ELSE lower(regexp_replace(save_mode, '^\s+|\s+$', '', 'g')) END AS save_mode
  FROM report_requests
),
e AS (
  SELECT v.request_id, v.kind, v.start_date, v.end_date, m.save_mode,
         coalesce(v.error, CASE WHEN m.save_mode NOT IN ('error', 'errorifexists', 'overwrite', 'append', 'ignore')
                                THEN 'bad_save_mode' END) AS err
  FROM v JOIN m ON m.request_id = v.request_id
),
present AS (
  SELECT DISTINCT CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS log_date FROM view_log
),
missing AS (
  SELECT e.request_id, count(*) AS missing_days
  FROM e, generate_series(CAST(e.start_date AS TIMESTAMP), CAST(e.end_date AS TIMESTAMP), INTERVAL 1 DAY) g(d)
  WHERE e.err IS NULL AND CAST(g.d AS DATE) NOT IN (SELECT log_date FROM present WHERE log_date IS NOT NULL)
  GROUP BY e.request_id
)
SELECT e.request_id, e.kind, e.start_date, e.end_date, e.save_mode,
  CASE WHEN e.err IS NOT NULL THEN e.err
       WHEN coalesce(missing.missing_days, 0) > 0 THEN 'missing_days'
       WHEN e.save_mode = 'overwrite' THEN 'replaced'
       WHEN e.save_mode = 'append' THEN 'appended'
       ELSE 'written' END AS status,
  CAST(coalesce(missing.missing_days, 0) AS BIGINT) AS missing_days
FROM e LEFT JOIN missing ON missing.request_id = e.request_id
"""
