"""Day keys, log dates and day-file names.

A day key is exactly eight digits, ``yyyyMMdd``, naming a real calendar date.
Log records take their day from the name of the file they landed in. The
driver-side helpers validate a requested range before any Spark job starts;
the column helpers do the same per row, returning null for anything that is
not a real day key.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY_KEY_PATTERN = r"\A[0-9]{8}\z"
DAY_FILE_PATTERN = r"\A[0-9]{8}[.]json\z"
_DAY_KEY_RE = re.compile(r"[0-9]{8}")


def parse_day_key(key: str) -> dt.date:
    """Parse ``yyyyMMdd``; raise ValueError unless it is eight digits and a real date."""
    if not isinstance(key, str) or not _DAY_KEY_RE.fullmatch(key):
        raise ValueError(f"day key must be eight digits yyyyMMdd, got {key!r}")
    try:
        return dt.date(int(key[:4]), int(key[4:6]), int(key[6:]))
    except ValueError as exc:
        raise ValueError(f"day key {key!r} is not a real date") from exc


def day_key(day: dt.date) -> str:
    return day.strftime("%Y%m%d")


def resolve_range(start: str, end: str) -> tuple[dt.date, dt.date]:
    """Validate an inclusive range of day keys; start must not be after end."""
    s, e = parse_day_key(start), parse_day_key(end)
    if s > e:
        raise ValueError(f"range start {start} is after its end {end}")
    return s, e


def days_in_range(start: str, end: str) -> list[dt.date]:
    s, e = resolve_range(start, end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def month_range(month: str) -> tuple[str, str]:
    """First and last day key of a month given as ``yyyyMM``."""
    if not isinstance(month, str) or not re.fullmatch(r"[0-9]{6}", month):
        raise ValueError(f"month must be six digits yyyyMM, got {month!r}")
    year, mon = int(month[:4]), int(month[4:])
    if not 1 <= mon <= 12:
        raise ValueError(f"month {month!r} is not a real month")
    first = dt.date(year, mon, 1)
    nxt = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return day_key(first), day_key(nxt - dt.timedelta(days=1))


def day_key_to_date(key: Column) -> Column:
    """Date of an eight-digit ``yyyyMMdd`` string column; null when it is not a real day."""
    iso = F.concat_ws("-", F.substring(key, 1, 4), F.substring(key, 5, 2), F.substring(key, 7, 2))
    return F.when(key.rlike(DAY_KEY_PATTERN), iso.try_cast("date"))


def log_date_of(file_name: Column) -> Column:
    """Viewing day of a log row: the date in the first eight characters of its file name."""
    return day_key_to_date(F.substring(file_name, 1, 8))


def last_segment(path: Column) -> Column:
    """File name of a path: everything after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def directory_of(path: Column) -> Column:
    """Directory of a path: everything before its last '/' ('' when there is none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def day_file_date(path: Column) -> Column:
    """Date of a day file, whose name is exactly ``yyyyMMdd.json``; null for any other file."""
    name = last_segment(path)
    return F.when(name.rlike(DAY_FILE_PATTERN), day_key_to_date(F.substring(name, 1, 8)))


def range_filter(log: DataFrame, start: str, end: str, date_col: str = "log_date",
                 file_col: str | None = "file_name") -> DataFrame:
    """Keep the rows of an inclusive day range.

    Besides the exact date predicate, a string range on the file name is added.
    It is implied by the date predicate, but unlike it the scan can use it
    (parquet statistics, partition pruning), so whole files and row groups
    outside the range are never read.
    """
    s, e = resolve_range(start, end)
    cond = F.col(date_col).between(F.lit(s), F.lit(e))
    if file_col is not None and file_col in log.columns:
        cond = (F.col(file_col) >= F.lit(day_key(s))) & (
            F.col(file_col) < F.lit(day_key(e + dt.timedelta(days=1)))
        ) & cond
    return log.where(cond)


def calendar(spark: SparkSession, start: str, end: str, col: str = "log_date") -> DataFrame:
    """One row per day of an inclusive range, leap days included."""
    s, e = resolve_range(start, end)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias(col)
    )
