"""Reading day files of JSON lines straight from a landing folder.

Each day of logs is one file ``<yyyyMMdd>.json`` holding one record per line.
All days of a request are read in one scan with one declared schema, so no
pass is spent inferring types and the schema cannot drift between files. The
viewing day of a row comes from its file's name (``_metadata.file_name``);
filters on it prune whole files before they are opened.

Parsing is lenient: a line that does not start with a whole JSON object becomes
a row of nulls, text after the object is ignored, and blank lines are no rows. ``TotalDuration`` is read as text and kept only
when it is an integer or a string of sign and digits, so "12" counts while
1.5 and "n/a" become null. For the strict line checks with reasons, ingest
the lines instead (``operators.ingest``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.days import DAY_FILE_PATTERN, day_key, days_in_range, log_date_of, month_range, resolve_range
from ..functions.json_lines import INTEGER_TEXT_PATTERN, JSON_OPTIONS, RECORD_SCHEMA, is_blank

DAY_FILE_GLOB = "[0-9][0-9][0-9][0-9][0-9][0-9][0-9][0-9].json"


class MissingDayFilesError(FileNotFoundError):
    """Some day of a requested range has no day file."""


def day_paths(directory: str, start: str, end: str) -> list[str]:
    """Paths of the day files of an inclusive range, ``<directory>/<yyyyMMdd>.json``."""
    base = directory.rstrip("/")
    return [f"{base}/{day_key(d)}.json" for d in days_in_range(start, end)]


DURATION_TYPES = ("bigint", "double")
BAD_DURATION_ACTIONS = ("null", "fail")

INTEGER_OR_DECIMAL_PATTERN = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _duration(text: Column, duration_type: str, on_bad: str) -> Column:
    """The duration as ``duration_type``: integers (JSON or quoted digits) for
    bigint, any JSON number or numeric string for double. A value that does
    not qualify is null, or fails the read when ``on_bad`` is 'fail'."""
    if duration_type not in DURATION_TYPES:
        raise ValueError(f"duration_type must be one of {DURATION_TYPES}, got {duration_type!r}")
    if on_bad not in BAD_DURATION_ACTIONS:
        raise ValueError(f"on_bad_duration must be one of {BAD_DURATION_ACTIONS}, got {on_bad!r}")
    pattern = INTEGER_TEXT_PATTERN if duration_type == "bigint" else INTEGER_OR_DECIMAL_PATTERN
    value = F.when(text.rlike(pattern), text.try_cast(duration_type))
    if on_bad == "fail":
        bad = text.isNotNull() & value.isNull()
        value = F.when(bad, F.raise_error(F.concat(F.lit("bad TotalDuration: "), text))).otherwise(value)
    return value


def _plain_path(uri: Column) -> Column:
    """The path as it was written, without the escapes of Spark's URI."""
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(F.contains(uri, F.lit("%")), decoded).otherwise(uri)


def _flat(raw: DataFrame, duration_type: str = "bigint", on_bad_duration: str = "null", mode: str = "PERMISSIVE",
          keep_path: bool = False) -> DataFrame:
    record = F.from_json("value", RECORD_SCHEMA, JSON_OPTIONS | {"mode": mode})
    src = record.getField("_source")
    text = src.getField("TotalDuration")
    return raw.where(~is_blank(F.col("value"))).select(
        *([_plain_path(F.col("_metadata.file_path")).alias("file_path")] if keep_path else []),
        log_date_of(F.col("_metadata.file_name")).alias("log_date"),
        F.col("_metadata.file_name").alias("file_name"),
        record.getField("_id").alias("_id"),
        src.getField("Contract").alias("Contract"),
        src.getField("Mac").alias("Mac"),
        src.getField("AppName").alias("AppName"),
        _duration(text, duration_type, on_bad_duration).alias("TotalDuration"),
    )


def read_day_files(spark: SparkSession, paths: Sequence[str], mode: str = "PERMISSIVE",
                   duration_type: str = "bigint", on_bad_duration: str = "null",
                   keep_path: bool = False) -> DataFrame:
    """The flat log of the given day files, read in one scan.

    A path that does not exist fails the read, as a missing day should; see
    :func:`read_directory` to find or skip missing days instead. An empty file
    gives no rows. ``duration_type`` ('bigint' or 'double') and
    ``on_bad_duration`` ('null' or 'fail') decide how ``TotalDuration`` is read.
    ``mode`` 'FAILFAST' fails on a broken line, and ``keep_path`` adds the file's path.
    """
    if not paths:
        raise ValueError("no day files to read")
    return _flat(spark.read.text(list(paths)), duration_type, on_bad_duration, mode, keep_path)


def _tree(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("pathGlobFilter", DAY_FILE_GLOB).option("recursiveFileLookup", "true").text(root)


def _below(root: str) -> str:
    """The part of a file's URI that leads to what lies in ``root``."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"


def tree_day_files(spark: SparkSession, root: str) -> list[str]:
    """Paths, from ``root``, of the files named like day files in its folders; empty ones too."""
    return sorted(unquote(f).split(_below(root), 1)[1] for f in _tree(spark, root).inputFiles())


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """The log of every day file in the folders below ``root``, read in one scan.

    The folders are listed, not the single files, so their number doesn't
    matter. Other files are never opened. ``file_path`` is the path from ``root``.
    """
    raw = _tree(spark, root).where(log_date_of(F.col("_metadata.file_name")).isNotNull())
    path, below = F.col("file_path"), F.lit(_below(root))
    relative = F.substring(path, F.instr(path, below) + F.length(below), F.length(path))
    return _flat(raw, keep_path=True).withColumn("file_path", relative)


def read_day(spark: SparkSession, directory: str, day: str, **options) -> DataFrame:
    """One day's log (``options`` as for :func:`read_day_files`)."""
    return read_day_files(spark, day_paths(directory, day, day), **options)


def read_range(spark: SparkSession, directory: str, start: str, end: str, **options) -> DataFrame:
    """The log of every day of an inclusive range; fails if a day file is missing."""
    return read_day_files(spark, day_paths(directory, start, end), **options)


def read_month(spark: SparkSession, directory: str, month: str, **options) -> DataFrame:
    """The log of every day of a ``yyyyMM`` month (leap days included); fails if a day file is missing."""
    start, end = month_range(month)
    return read_range(spark, directory, start, end, **options)


def read_directory(spark: SparkSession, directory: str, start: str, end: str,
                   allow_missing_days: bool = False, duration_type: str = "bigint",
                   on_bad_duration: str = "null") -> DataFrame:
    """The log of the day files of a directory that fall in a range.

    Only files named exactly ``yyyyMMdd.json`` after a real date count; notes,
    partial ``.tmp`` files and other days are skipped without being opened.
    Missing days of the range fail the read unless ``allow_missing_days``.
    """
    s, e = resolve_range(start, end)
    raw = (
        spark.read.option("pathGlobFilter", DAY_FILE_GLOB)
        .option("recursiveFileLookup", "false")
        .text(directory)
    )
    name = F.col("_metadata.file_name")
    in_range = name.rlike(DAY_FILE_PATTERN) & log_date_of(name).between(F.lit(s), F.lit(e))
    kept = raw.where(in_range)
    if not allow_missing_days:
        present = {f.rsplit("/", 1)[-1][:8] for f in kept.inputFiles()}
        gone = [day_key(d) for d in days_in_range(start, end) if day_key(d) not in present]
        if gone:
            raise MissingDayFilesError("no day file for: " + ", ".join(gone))
    return _flat(kept, duration_type, on_bad_duration)
