"""Shared parameters and SQL building blocks of the jobs.

The jobs report on one month of logs by default; every job takes its range
as arguments, so these are only defaults.
"""

from __future__ import annotations

DEFAULT_START = "20250601"
DEFAULT_END = "20250630"
DEFAULT_MONTH = "202506"

# Contract looked up by the lookup jobs unless another is given: the demo
# contract of the box feed, which is also its heaviest key.
DEFAULT_CONTRACT = "PUB0000001"

# Reference SQL (DuckDB dialect) over the landed tables, registered as views
# under their own names. It states independently what the jobs compute and is
# used to test them. The flat, dated log and its categorized form:
LOG_CTE = """
log AS (
  SELECT CAST(try_strptime(substr(file_name, 1, 8), '%Y%m%d') AS DATE) AS log_date,
         _id, file_name, ingest_ts,
         _source.Contract AS Contract, _source.Mac AS Mac,
         _source.AppName AS AppName, _source.TotalDuration AS TotalDuration
  FROM view_log
)"""

CATEGORIZED_CTE = LOG_CTE + """,
categorized AS (
  SELECT log.*, coalesce(c.category, 'Khác') AS Category, c.report_column
  FROM log LEFT JOIN app_catalog c ON c.app_code = log.AppName
)"""


def report_sums_sql(other: bool = False) -> str:
    cols = ["TVDuration", "MovieDuration", "ChildDuration", "SportDuration", "RelaxDuration"]
    parts = [
        f"CAST(coalesce(sum(TotalDuration) FILTER (WHERE report_column = '{c}'), 0) AS BIGINT) AS {c}"
        for c in cols
    ]
    if other:
        parts.append(
            "CAST(coalesce(sum(TotalDuration) FILTER (WHERE report_column IS NULL), 0) AS BIGINT) AS OtherDuration"
        )
    return ",\n  ".join(parts)


def default_range_sql(col: str = "log_date") -> str:
    """SQL predicate of the default reporting range."""
    return f"{col} BETWEEN DATE '2025-06-01' AND DATE '2025-06-30'"
