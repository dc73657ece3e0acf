"""Audit and contract-analytics jobs over a warehouse folder.

Each job reads the flat log (and the catalog where categories matter) and
applies one operator. Reference SQL for each follows the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.days import range_filter
from ..operators import activity as act
from ..operators import audits as aud
from ..operators import reports as ops
from ..session import write_once
from ..sources.tables import APP_CATALOG, VIEW_LOG, flatten_log, read_categories, read_log, read_table
from .common import CATEGORIZED_CTE, DEFAULT_END, DEFAULT_START, LOG_CTE, default_range_sql, report_sums_sql


def count_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per day of the log's span, 0 for days without rows."""
    return aud.count_per_day(read_log(spark, base_dir))


def count_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """All log rows and the number of days they span."""
    return aud.count_total(read_log(spark, base_dir))


def distinct_apps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct app codes, null included, with row counts."""
    return aud.distinct_apps(read_log(spark, base_dir))


def dedupe_exact_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One copy of every log row with its number of copies."""
    return aud.dedupe_exact_rows(read_log(spark, base_dir))


def duplicate_id_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record ids that arrived in differing versions."""
    return aud.duplicate_id_conflicts(read_log(spark, base_dir))


def data_quality_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily data-quality profile of the log."""
    raw = read_table(spark, base_dir, VIEW_LOG)
    log = flatten_log(raw, extra=[F.col("_source").isNull().alias("null_source")])
    return aud.data_quality_by_day(log)


def late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late arrivals per day and days late."""
    return aud.late_rows(read_log(spark, base_dir))


def hot_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contracts with at least 1% of all rows."""
    return aud.hot_contracts(read_log(spark, base_dir))


def unknown_app_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """App codes outside the catalog, with volume and nearest catalog code."""
    return aud.unknown_app_codes(read_log(spark, base_dir), read_table(spark, base_dir, APP_CATALOG))


def daily_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and category: rows, distinct contracts, total duration."""
    cats = read_categories(spark, base_dir)
    return aud.daily_category_totals(cats.apply(read_log(spark, base_dir)))


def day_over_day_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category and day: total, previous day's total and change."""
    cats = read_categories(spark, base_dir)
    return aud.day_over_day_change(cats.apply(read_log(spark, base_dir)))


def reconcile(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
              end: str = DEFAULT_END, fail_on_mismatch: bool = True) -> DataFrame:
    """Every contract followed through raw log, category totals and period report.

    Each stage is computed from the log by the job's own code, so a fault in one
    of them shows. With ``fail_on_mismatch`` the run raises when any contract is
    unbalanced.
    """
    cats = read_categories(spark, base_dir)
    log = cats.apply(range_filter(read_log(spark, base_dir), start, end))
    report = ops.period_report(log, cats.spec)
    result = write_once(aud.reconcile(log, ops.category_totals(log), report, cats.spec), "reconciled")
    if fail_on_mismatch:
        aud.assert_balanced(result)
    return result


def reconcile_stacked_period(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                             end: str = DEFAULT_END) -> DataFrame:
    """The stacked report summed per contract against the period report."""
    cats = read_categories(spark, base_dir)
    log = cats.apply(range_filter(read_log(spark, base_dir), start, end))
    return aud.reconcile_stacked_period(ops.stacked_report(log, cats.spec), ops.period_report(log, cats.spec), cats.spec)


def contract_activity_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract (null a group): days with rows, rows and total duration."""
    return act.contract_activity_days(read_log(spark, base_dir))


def contract_first_last_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract: first and last day seen and the number of active days."""
    return act.contract_first_last_seen(read_log(spark, base_dir))


def new_contracts_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: active contracts, those seen for the first time, and returning ones."""
    return act.new_contracts_per_day(read_log(spark, base_dir))


def rolling_7day_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract and active day: the day's total and the trailing seven-day total."""
    return act.rolling_7day_totals(read_log(spark, base_dir))


def contract_day_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days on which a contract watched more than its mean plus three standard deviations."""
    return act.contract_day_outliers(read_log(spark, base_dir))


def weekday_weekend_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract: viewing time on weekdays and on weekends."""
    return act.weekday_weekend_split(read_log(spark, base_dir))


def device_count_per_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per contract: distinct devices and rows."""
    return act.device_count_per_contract(read_log(spark, base_dir))


def shared_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices seen under two or more contracts, with those contracts."""
    return act.shared_devices(read_log(spark, base_dir))


def _period(spark: SparkSession, base_dir: str, start: str, end: str):
    cats = read_categories(spark, base_dir)
    log = cats.apply(range_filter(read_log(spark, base_dir), start, end))
    return ops.period_report(log, cats.spec), cats.spec


def most_watched_category(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """Per contract: the report category with the largest total over the range."""
    report, spec = _period(spark, base_dir, start, end)
    return act.most_watched_category(report, spec)


def contract_taste(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """Per contract: the report categories it watched over the range, in report order."""
    report, spec = _period(spark, base_dir, start, end)
    return act.contract_taste(report, spec)


def category_share(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    """Per contract and report category: the share of the contract's reported time."""
    report, spec = _period(spark, base_dir, start, end)
    return act.category_share(report, spec)


def top_contracts_per_category(spark: SparkSession, base_dir: str, start: str = DEFAULT_START,
                               end: str = DEFAULT_END, k: int = 10) -> DataFrame:
    """For each report category, the ``k`` contracts with the most time over the range."""
    report, spec = _period(spark, base_dir, start, end)
    return act.top_contracts_per_category(report, spec, k)


# Reference SQL (DuckDB) of the jobs above.
COUNT_PER_DAY_SQL = "WITH " + LOG_CTE + """,
counts AS (SELECT log_date, count(*) AS n FROM log WHERE log_date IS NOT NULL GROUP BY log_date),
span AS (
  SELECT CAST(unnest(generate_series(CAST(min(log_date) AS TIMESTAMP), CAST(max(log_date) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS log_date
  FROM counts
)
SELECT s.log_date, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM span s LEFT JOIN counts c ON c.log_date = s.log_date
"""

COUNT_TOTAL_SQL = "WITH " + LOG_CTE + """
SELECT count(*) AS n_rows, count(DISTINCT log_date) AS n_days FROM log
"""

DISTINCT_APPS_SQL = "WITH " + LOG_CTE + """
SELECT AppName, count(*) AS n_rows FROM log GROUP BY AppName
"""

DEDUPE_EXACT_ROWS_SQL = "WITH " + LOG_CTE + """
SELECT _id, file_name, ingest_ts, Contract, Mac, AppName, TotalDuration, count(*) AS copies
FROM log GROUP BY _id, file_name, ingest_ts, Contract, Mac, AppName, TotalDuration
"""

DUPLICATE_ID_CONFLICTS_SQL = "WITH " + LOG_CTE + """,
v AS (
  SELECT _id, file_name, ingest_ts, Contract, Mac, AppName, TotalDuration, count(*) AS c
  FROM log GROUP BY _id, file_name, ingest_ts, Contract, Mac, AppName, TotalDuration
)
SELECT _id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM v GROUP BY _id HAVING count(*) > 1
"""

DATA_QUALITY_BY_DAY_SQL = """
WITH v AS (
  SELECT _id, file_name, ingest_ts, _source, count(*) AS c
  FROM view_log GROUP BY _id, file_name, ingest_ts, _source
),
d AS (SELECT CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS log_date, * FROM v)
SELECT log_date,
  CAST(sum(c) AS BIGINT) AS n_rows,
  CAST(coalesce(sum(c) FILTER (WHERE _source IS NULL), 0) AS BIGINT) AS null_source,
  CAST(coalesce(sum(c) FILTER (WHERE _source.Contract IS NULL), 0) AS BIGINT) AS null_contract,
  CAST(coalesce(sum(c) FILTER (WHERE _source.AppName IS NULL), 0) AS BIGINT) AS null_app,
  CAST(coalesce(sum(c) FILTER (WHERE _source.TotalDuration IS NULL), 0) AS BIGINT) AS null_duration,
  CAST(coalesce(sum(c) FILTER (WHERE _source.TotalDuration < 0), 0) AS BIGINT) AS negative_duration,
  CAST(coalesce(sum(c) FILTER (WHERE _source.TotalDuration = 0), 0) AS BIGINT) AS zero_duration,
  CAST(sum(c) - count(*) AS BIGINT) AS repeated_rows,
  CAST(coalesce(sum(c) FILTER (WHERE CAST(ingest_ts AS DATE) > log_date), 0) AS BIGINT) AS late_rows
FROM d GROUP BY log_date
"""

LATE_ROWS_SQL = "WITH " + LOG_CTE + """,
l AS (SELECT *, CAST(date_diff('day', log_date, CAST(ingest_ts AS DATE)) AS INTEGER) AS days_late FROM log)
SELECT log_date, days_late, count(*) AS n_rows, CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS total_duration
FROM l WHERE days_late >= 1 GROUP BY log_date, days_late
"""

HOT_CONTRACTS_SQL = "WITH " + LOG_CTE + """
SELECT Contract, count(*) AS n_rows, count(*) / (SELECT count(*) FROM log) AS share
FROM log WHERE Contract IS NOT NULL GROUP BY Contract
HAVING count(*) >= 0.01 * (SELECT count(*) FROM log)
"""

UNKNOWN_APP_CODES_SQL = "WITH " + LOG_CTE + r""",
u AS (
  SELECT AppName, count(*) AS n_rows, CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS total_duration
  FROM log WHERE AppName IS NULL OR AppName NOT IN (SELECT app_code FROM app_catalog)
  GROUP BY AppName
)
SELECT u.AppName, u.n_rows, u.total_duration, c.app_code AS near_code
FROM u LEFT JOIN app_catalog c ON c.app_code = upper(regexp_replace(u.AppName, '^\s+|\s+$', '', 'g'))
"""

DAILY_CATEGORY_TOTALS_SQL = "WITH " + CATEGORIZED_CTE + """
SELECT log_date, Category, count(*) AS n_rows, count(DISTINCT Contract) AS n_contracts,
       CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS total_duration
FROM categorized GROUP BY log_date, Category
"""

DAY_OVER_DAY_CHANGE_SQL = "WITH " + CATEGORIZED_CTE + """,
daily AS (SELECT Category, log_date, sum(TotalDuration) AS t FROM categorized GROUP BY Category, log_date),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(log_date) AS TIMESTAMP), CAST(max(log_date) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS log_date
  FROM daily
),
grid AS (SELECT c.Category, d.log_date FROM (SELECT DISTINCT Category FROM daily) c CROSS JOIN days d),
t AS (
  SELECT g.Category, g.log_date, CAST(coalesce(daily.t, 0) AS BIGINT) AS total
  FROM grid g LEFT JOIN daily ON daily.Category = g.Category AND daily.log_date = g.log_date
)
SELECT Category, log_date, total,
       lag(total) OVER (PARTITION BY Category ORDER BY log_date) AS prev_total,
       total - lag(total) OVER (PARTITION BY Category ORDER BY log_date) AS change
FROM t
"""

RECONCILE_SQL = "WITH " + CATEGORIZED_CTE + f""",
c AS (SELECT * FROM categorized WHERE {default_range_sql()}),
raw AS (SELECT Contract, sum(TotalDuration) AS raw_total FROM c GROUP BY Contract),
totals AS (
  SELECT Contract, Category, report_column, sum(TotalDuration) AS t
  FROM c GROUP BY Contract, Category, report_column
),
g AS (
  SELECT Contract, sum(t) AS grouped_total,
         sum(t) FILTER (WHERE Category = 'Khác') AS other_total,
         sum(t) FILTER (WHERE report_column IS NOT NULL) AS report_total
  FROM totals GROUP BY Contract
),
j AS (
  SELECT raw.Contract,
         CAST(coalesce(raw_total, 0) AS BIGINT) AS raw_total,
         CAST(coalesce(grouped_total, 0) AS BIGINT) AS grouped_total,
         CAST(coalesce(report_total, 0) AS BIGINT) AS report_total,
         CAST(coalesce(other_total, 0) AS BIGINT) AS other_total
  FROM raw JOIN g ON raw.Contract IS NOT DISTINCT FROM g.Contract
)
SELECT *, raw_total = grouped_total AND grouped_total = report_total + other_total AS balanced FROM j
"""

RECONCILE_STACKED_PERIOD_SQL = "WITH " + CATEGORIZED_CTE + f""",
c AS (SELECT * FROM categorized WHERE {default_range_sql()}),
stacked AS (SELECT log_date, Contract, {report_sums_sql()} FROM c GROUP BY log_date, Contract),
period AS (SELECT Contract, {report_sums_sql()} FROM c GROUP BY Contract),
s AS (
  SELECT Contract, sum(TVDuration + MovieDuration + ChildDuration + SportDuration + RelaxDuration) AS t
  FROM stacked GROUP BY Contract
),
p AS (
  SELECT Contract, sum(TVDuration + MovieDuration + ChildDuration + SportDuration + RelaxDuration) AS t
  FROM period GROUP BY Contract
)
SELECT s.Contract, CAST(s.t AS BIGINT) AS stacked_total, CAST(p.t AS BIGINT) AS period_total,
       s.t = p.t AS equal
FROM s JOIN p ON s.Contract IS NOT DISTINCT FROM p.Contract
"""

CONTRACT_ACTIVITY_DAYS_SQL = "WITH " + LOG_CTE + """
SELECT Contract, count(DISTINCT log_date) AS active_days, count(*) AS n_rows,
       CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS total_duration
FROM log GROUP BY Contract
"""

CONTRACT_FIRST_LAST_SEEN_SQL = "WITH " + LOG_CTE + """
SELECT Contract, min(log_date) AS first_day, max(log_date) AS last_day, count(DISTINCT log_date) AS active_days
FROM log WHERE Contract IS NOT NULL GROUP BY Contract
"""

NEW_CONTRACTS_PER_DAY_SQL = "WITH " + LOG_CTE + """,
a AS (SELECT DISTINCT log_date, Contract FROM log WHERE Contract IS NOT NULL),
f AS (SELECT Contract, min(log_date) AS fd FROM a GROUP BY Contract),
d AS (SELECT DISTINCT log_date FROM log)
SELECT d.log_date, count(a.Contract) AS n_active,
       count(a.Contract) FILTER (WHERE a.log_date = f.fd) AS n_new,
       count(a.Contract) FILTER (WHERE a.log_date <> f.fd) AS n_returning
FROM d LEFT JOIN a ON a.log_date = d.log_date LEFT JOIN f ON f.Contract = a.Contract
GROUP BY d.log_date
"""

DAY_TOTALS_CTE = LOG_CTE + """,
d AS (
  SELECT Contract, log_date, CAST(coalesce(sum(TotalDuration), 0) AS BIGINT) AS day_total
  FROM log WHERE Contract IS NOT NULL GROUP BY Contract, log_date
)"""

ROLLING_7DAY_TOTALS_SQL = "WITH " + DAY_TOTALS_CTE + """
SELECT Contract, log_date, day_total,
       CAST(sum(day_total) OVER (PARTITION BY Contract ORDER BY log_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS trailing_7d
FROM d
"""

CONTRACT_DAY_OUTLIERS_SQL = "WITH " + DAY_TOTALS_CTE + """,
s AS (
  SELECT *, count(*) OVER w AS n, avg(day_total) OVER w AS mean, stddev_pop(day_total) OVER w AS sd
  FROM d WINDOW w AS (PARTITION BY Contract)
)
SELECT Contract, log_date, day_total, mean, sd AS stddev FROM s WHERE n >= 7 AND day_total > mean + 3 * sd
"""

WEEKDAY_WEEKEND_SPLIT_SQL = "WITH " + LOG_CTE + """
SELECT Contract,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE dayofweek(log_date) NOT IN (0, 6)), 0) AS BIGINT) AS weekday_total,
  CAST(coalesce(sum(TotalDuration) FILTER (WHERE dayofweek(log_date) IN (0, 6)), 0) AS BIGINT) AS weekend_total
FROM log WHERE Contract IS NOT NULL GROUP BY Contract
"""

DEVICE_COUNT_PER_CONTRACT_SQL = "WITH " + LOG_CTE + """
SELECT Contract, count(DISTINCT Mac) AS n_devices, count(*) AS n_rows
FROM log WHERE Contract IS NOT NULL GROUP BY Contract
"""

SHARED_DEVICES_SQL = "WITH " + LOG_CTE + """
SELECT Mac, count(DISTINCT Contract) AS n_contracts, list_sort(list(DISTINCT Contract)) AS contracts
FROM log WHERE Mac IS NOT NULL AND Contract IS NOT NULL
GROUP BY Mac HAVING count(DISTINCT Contract) >= 2
"""

PERIOD_CTE = CATEGORIZED_CTE + f""",
r AS (
  SELECT Contract, {report_sums_sql()}
  FROM categorized WHERE {default_range_sql()} GROUP BY Contract
)"""

MOST_WATCHED_CATEGORY_SQL = "WITH " + PERIOD_CTE + """,
g AS (
  SELECT *, greatest(TVDuration, MovieDuration, ChildDuration, SportDuration, RelaxDuration) AS m
  FROM r WHERE Contract IS NOT NULL
)
SELECT Contract,
  CASE WHEN m > 0 THEN CASE WHEN TVDuration = m THEN 'TV' WHEN MovieDuration = m THEN 'Movie'
       WHEN ChildDuration = m THEN 'Child' WHEN SportDuration = m THEN 'Sport' ELSE 'Relax' END END
    AS most_watched,
  CASE WHEN m > 0 THEN m END AS max_duration
FROM g
"""

CONTRACT_TASTE_SQL = "WITH " + PERIOD_CTE + """,
t AS (
  SELECT Contract, list_filter(list_value(
    CASE WHEN TVDuration > 0 THEN 'TV' END, CASE WHEN MovieDuration > 0 THEN 'Movie' END,
    CASE WHEN ChildDuration > 0 THEN 'Child' END, CASE WHEN SportDuration > 0 THEN 'Sport' END,
    CASE WHEN RelaxDuration > 0 THEN 'Relax' END), lambda x: x IS NOT NULL) AS taste
  FROM r WHERE Contract IS NOT NULL
)
SELECT Contract, taste, CAST(len(taste) AS INTEGER) AS n_categories FROM t
"""

LONG_REPORT_CTE = PERIOD_CTE + """,
long AS (
  SELECT Contract, 'TV' AS category, TVDuration AS duration FROM r WHERE Contract IS NOT NULL
  UNION ALL SELECT Contract, 'Movie', MovieDuration FROM r WHERE Contract IS NOT NULL
  UNION ALL SELECT Contract, 'Child', ChildDuration FROM r WHERE Contract IS NOT NULL
  UNION ALL SELECT Contract, 'Sport', SportDuration FROM r WHERE Contract IS NOT NULL
  UNION ALL SELECT Contract, 'Relax', RelaxDuration FROM r WHERE Contract IS NOT NULL
)"""

CATEGORY_SHARE_SQL = "WITH " + LONG_REPORT_CTE + """,
g AS (SELECT Contract, sum(duration) AS grand FROM long GROUP BY Contract)
SELECT long.Contract, category, duration, duration / grand AS share
FROM long JOIN g ON g.Contract = long.Contract WHERE grand > 0
"""

TOP_CONTRACTS_PER_CATEGORY_SQL = "WITH " + LONG_REPORT_CTE + """
SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY duration DESC, Contract ASC) AS INTEGER)
         AS rank,
       Contract, duration
FROM long
QUALIFY row_number() OVER (PARTITION BY category ORDER BY duration DESC, Contract ASC) <= 10
"""
