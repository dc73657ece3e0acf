"""Report jobs over a warehouse folder: the log, categorized, in three shapes.

Each job takes ``(spark, base_dir)`` plus its parameters and returns a lazy
DataFrame; nothing runs until the caller acts on it, except the range checks
that must fail a run early (missing days).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.days import day_key, days_in_range, log_date_of, month_range, range_filter, resolve_range
from ..operators import corrections
from ..operators import reports as ops
from ..session import fresh_dir
from ..sources.csv_export import read_csv, write_csv
from ..sources.tables import VIEW_LOG, flatten_log, read_categories, read_log, read_table
from .common import (
    CATEGORIZED_CTE,
    DEFAULT_CONTRACT,
    DEFAULT_END,
    DEFAULT_MONTH,
    DEFAULT_START,
    LOG_CTE,
    default_range_sql,
    report_sums_sql,
)


class MissingDaysError(ValueError):
    """A requested day has no log rows."""

    def __init__(self, days: list[dt.date]):
        self.days = days
        super().__init__("no log data for day(s): " + ", ".join(d.strftime("%Y%m%d") for d in days))


def categorized_log(spark: SparkSession, base_dir: str, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """The flat log with its Category, optionally restricted to a day range."""
    log = read_log(spark, base_dir)
    if start is not None or end is not None:
        log = range_filter(log, start or end, end or start)
    return read_categories(spark, base_dir).apply(log)


def missing_days(log: DataFrame, start: str, end: str) -> list[dt.date]:
    """Days of the range without a single log row.

    Reads only the file-name column; the result has at most one row per day.
    """
    wanted = days_in_range(start, end)
    if "file_name" in log.columns:
        # Distinct file names first (a dictionary-encoded column, pruned to the
        # range by the scan), then dates for those few names only.
        first, last = day_key(wanted[0]), day_key(wanted[-1] + dt.timedelta(days=1))
        names = log.where((F.col("file_name") >= first) & (F.col("file_name") < last)).select("file_name")
        days = names.distinct().select(log_date_of(F.col("file_name")))
    else:
        days = range_filter(log, start, end).select("log_date").distinct()
    present = {r[0] for r in days.collect()}
    return [d for d in wanted if d not in present]


def require_days(log: DataFrame, start: str, end: str) -> None:
    gone = missing_days(log, start, end)
    if gone:
        raise MissingDaysError(gone)


def project_nested(spark: SparkSession, base_dir: str) -> DataFrame:
    """App, contract and duration lifted out of every record; null where the
    record has no payload."""
    raw = read_table(spark, base_dir, VIEW_LOG)
    return raw.select(*[F.col("_source").getField(f).alias(f) for f in ("AppName", "Contract", "TotalDuration")])


def categorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with its content category; no row is dropped."""
    return categorized_log(spark, base_dir).select(
        "log_date", "Contract", "AppName", "TotalDuration", "Category"
    )


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total duration per contract and category over all days."""
    return ops.category_totals(categorized_log(spark, base_dir))


def _exported(spark: SparkSession, report: DataFrame, spec, target: str | None, mode: str) -> DataFrame:
    """The report itself, or, with a target, the report written as one CSV
    part file with a header and read back."""
    if target is None:
        return report
    write_csv(report, target, mode)
    return read_csv(spark, target, ops.report_schema(spec))


def report_period(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                  end: str = DEFAULT_END, target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Per contract, duration in each of the five report categories over the range.

    All days of the range are read in one scan and reduced in one shuffle.
    With ``target`` the report is also exported as one CSV file (see
    :func:`_exported`).
    """
    resolve_range(start, end)
    cats = read_categories(spark, base_dir)
    report = ops.period_report(cats.apply(range_filter(read_log(spark, base_dir), start, end)), cats.spec)
    return _exported(spark, report, cats.spec, target, mode)


def report_period_with_other(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END) -> DataFrame:
    """The period report plus an OtherDuration column, so columns add up to the input."""
    cats = read_categories(spark, base_dir)
    log = range_filter(read_log(spark, base_dir), start, end)
    return ops.period_report(cats.apply(log), cats.spec, include_other=True)


def report_stacked_with_day(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END) -> DataFrame:
    """One fixed-column report row per day and contract, with the day."""
    cats = read_categories(spark, base_dir)
    log = range_filter(read_log(spark, base_dir), start, end)
    return ops.stacked_report(cats.apply(log), cats.spec, keep_day=True)


def report_stacked(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END, allow_missing_days: bool = False, target: str | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Daily fixed-column reports appended, without the day column.

    Fails naming the days of the range that have no data unless
    ``allow_missing_days``. With ``target`` the report is also exported as
    one CSV file.
    """
    resolve_range(start, end)
    log = read_log(spark, base_dir)
    if not allow_missing_days:
        require_days(log, start, end)
    cats = read_categories(spark, base_dir)
    report = ops.stacked_report(cats.apply(range_filter(log, start, end)), cats.spec)
    return _exported(spark, report, cats.spec, target, mode)


def exported_period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The period report, written as one CSV file in a new folder and read back."""
    return report_period(spark, base_dir, target=fresh_dir(spark, "report-period"))


def exported_stacked_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stacked report, written as one CSV file in a new folder and read back."""
    return report_stacked(spark, base_dir, target=fresh_dir(spark, "report-stacked"))


def restate_published_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows to add or replace in daily reports that went out before all records had arrived."""
    cats = read_categories(spark, base_dir)
    return corrections.restated_rows(cats.apply(read_log(spark, base_dir)), cats.spec)


def report_stacked_month(spark: SparkSession, base_dir: str, month: str = DEFAULT_MONTH,
                         allow_missing_days: bool = False) -> DataFrame:
    """The stacked report of every day of a ``yyyyMM`` month."""
    start, end = month_range(month)
    return report_stacked(spark, base_dir, start, end, allow_missing_days)


def report_single_day(spark: SparkSession, base_dir: str, day: str = DEFAULT_START) -> DataFrame:
    """One day's report: a column per category present, 'other' kept. Raises if
    the log has no such day."""
    cats = read_categories(spark, base_dir)
    log = cats.apply(range_filter(read_log(spark, base_dir), day, day))
    if log.isEmpty():
        raise ValueError(f"no log for day {day}")
    return ops.fill_zero(ops.single_day_report(log, cats.spec))


def filter_log(spark: SparkSession, base_dir: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    """Raw log rows of one contract, matched exactly on the nested field.

    The predicate reaches the parquet scan as a nested-field filter.
    """
    raw = read_table(spark, base_dir, VIEW_LOG).where(F.col("_source.Contract") == F.lit(contract))
    return flatten_log(raw).select("log_date", "AppName", "Contract", "TotalDuration")


def filter_totals(spark: SparkSession, base_dir: str, contract: str = DEFAULT_CONTRACT) -> DataFrame:
    """One contract's category totals over all days."""
    log = categorized_log(spark, base_dir).where(F.col("Contract") == F.lit(contract))
    return ops.category_totals(log)


def filter_report(spark: SparkSession, base_dir: str, contract: str = DEFAULT_CONTRACT,
                  start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """One contract's period-report row; no row when it has no rows in range."""
    cats = read_categories(spark, base_dir)
    log = range_filter(read_log(spark, base_dir), start, end).where(F.col("Contract") == F.lit(contract))
    return ops.period_report(cats.apply(log), cats.spec)


def preview_report(spark: SparkSession, base_dir: str, n: int = 20, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """The first ``n`` period-report rows by contract (null first): a
    distributed top-n, never a full sort."""
    report = report_period(spark, base_dir, start, end)
    return report.orderBy(F.col("Contract").asc_nulls_first()).limit(n)


# Reference SQL of the jobs above, over the default range.
PROJECT_NESTED_SQL = """
SELECT _source.AppName AS AppName, _source.Contract AS Contract, _source.TotalDuration AS TotalDuration
FROM view_log
"""

CATEGORIZE_SQL = "WITH " + CATEGORIZED_CTE + """
SELECT log_date, Contract, AppName, TotalDuration, Category FROM categorized
"""

CATEGORY_TOTALS_SQL = "WITH " + CATEGORIZED_CTE + """
SELECT Contract, Category, CAST(sum(TotalDuration) AS BIGINT) AS TotalDuration
FROM categorized GROUP BY Contract, Category
"""

PERIOD_REPORT_SQL = "WITH " + CATEGORIZED_CTE + f"""
SELECT Contract,
  {report_sums_sql()}
FROM categorized WHERE {default_range_sql()}
GROUP BY Contract
"""

PERIOD_REPORT_WITH_OTHER_SQL = "WITH " + CATEGORIZED_CTE + f"""
SELECT Contract,
  {report_sums_sql(other=True)}
FROM categorized WHERE {default_range_sql()}
GROUP BY Contract
"""

STACKED_REPORT_WITH_DAY_SQL = "WITH " + CATEGORIZED_CTE + f"""
SELECT log_date, Contract,
  {report_sums_sql()}
FROM categorized WHERE {default_range_sql()}
GROUP BY log_date, Contract
"""

STACKED_REPORT_SQL = "WITH " + CATEGORIZED_CTE + f"""
SELECT Contract,
  {report_sums_sql()}
FROM categorized WHERE {default_range_sql()}
GROUP BY log_date, Contract
"""

FILTER_LOG_SQL = "WITH " + LOG_CTE + """
SELECT log_date, AppName, Contract, TotalDuration FROM log WHERE Contract = 'PUB0000001'
"""

FILTER_TOTALS_SQL = "WITH " + CATEGORIZED_CTE + """
SELECT Contract, Category, CAST(sum(TotalDuration) AS BIGINT) AS TotalDuration
FROM categorized WHERE Contract = 'PUB0000001' GROUP BY Contract, Category
"""

FILTER_REPORT_SQL = "WITH " + CATEGORIZED_CTE + f"""
SELECT Contract,
  {report_sums_sql()}
FROM categorized WHERE {default_range_sql()} AND Contract = 'PUB0000001'
GROUP BY Contract
"""

PREVIEW_REPORT_SQL = "WITH " + CATEGORIZED_CTE + f""",
report AS (
  SELECT Contract,
    {report_sums_sql()}
  FROM categorized WHERE {default_range_sql()}
  GROUP BY Contract
)
SELECT * FROM report ORDER BY Contract ASC NULLS FIRST LIMIT 20
"""

SINGLE_DAY_REPORT_SQL = "WITH " + CATEGORIZED_CTE + """
SELECT Contract,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Giải trí'), 0) AS BIGINT) AS TVDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Khác'), 0) AS BIGINT) AS "Khác",
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Phim ảnh'), 0) AS BIGINT) AS MovieDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Thể thao'), 0) AS BIGINT) AS SportDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Truyền hình'), 0) AS BIGINT) AS RelaxDuration,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE Category = 'Trẻ em'), 0) AS BIGINT) AS ChildDuration
FROM categorized WHERE log_date = DATE '2025-06-01'
GROUP BY Contract
"""

PERIOD_REPORT_ALL_DAYS_SQL = "WITH " + CATEGORIZED_CTE + f"""
SELECT Contract,
  {report_sums_sql()}
FROM categorized
GROUP BY Contract
"""

RESTATED_DAYS_SQL = "WITH " + CATEGORIZED_CTE + f""",
now AS (SELECT log_date, Contract, {report_sums_sql()} FROM categorized GROUP BY log_date, Contract),
published AS (
  SELECT log_date, Contract, {report_sums_sql()}
  FROM categorized WHERE ingest_ts < log_date + INTERVAL 2 DAY GROUP BY log_date, Contract
),
changed AS (SELECT * FROM now EXCEPT SELECT * FROM published)
SELECT c.*, NOT EXISTS (
  SELECT 1 FROM published p WHERE p.log_date = c.log_date AND p.Contract IS NOT DISTINCT FROM c.Contract
) AS is_new
FROM changed c
"""
