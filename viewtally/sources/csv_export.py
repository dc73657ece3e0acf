"""Report exports: one CSV file with a header, and reading it back.

A report is small next to the log it summarises, so it is written by a single
task into one part file. ``shuffle=True`` (the default) first keeps the report
in parquet files, sorted by its first column, so the aggregation itself still
runs in parallel and the one task reads a few bytes a row;
``coalesce(1)`` would pull the whole final aggregation into the one task.
Values survive a round trip unchanged: quotes are doubled, surrounding spaces
are kept, and null is written as an empty field while an empty string is
written as ``""``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import fresh_dir

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

SAVE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def write_csv(report: DataFrame, path: str, mode: str = "errorifexists", shuffle: bool = True) -> None:
    """Write a report as one CSV part file with a header row.

    Fails when ``path`` exists unless another save mode is given. An empty
    report still writes a header-only file.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {SAVE_MODES}")
    if shuffle:
        path_kept, first = fresh_dir(report.sparkSession, "report-rows"), f"`{report.columns[0]}`"
        report.repartition(first).sortWithinPartitions(first).write.option("compression", "zstd").parquet(path_kept)
        report = report.sparkSession.read.schema(report.schema).parquet(path_kept)
    report.coalesce(1).write.mode(mode).options(**CSV_OPTIONS).csv(path)


_ESCAPED = frozenset("\"#%'*/:=?\\{[]^\x7f") | {chr(i) for i in range(1, 32)}


def _folder_value(value: object) -> str:
    """A value as Spark writes it in a folder's name."""
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED else c for c in str(value)) or "__HIVE_DEFAULT_PARTITION__"


def write_csv_each(reports: DataFrame, keys: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write many reports in one job, each as one CSV part file with a header row.

    The columns of ``keys`` tell the reports apart and name their folders,
    ``path/<column>=<value>/...``. A report of ``keys`` without rows gets a
    header-only file.
    """
    names = keys.columns
    reports.repartition(*names).write.mode(mode).partitionBy(*names).options(**CSV_OPTIONS).csv(path)
    schema = T.StructType([T.StructField("value", T.StringType()), *keys.schema.fields])
    filled = keys.sparkSession.read.schema(schema).text(path).select(*names).distinct()
    same = [F.coalesce(keys[n].cast("string"), F.lit("")) == F.coalesce(filled[n].cast("string"), F.lit("")) for n in names]
    for key in keys.join(filled, same, "left_anti").collect():
        place = "/".join(f"{n}={_folder_value(key[n])}" for n in names)
        write_csv(reports.limit(0).drop(*names), f"{path}/{place}", mode)


# On reading, only an unquoted empty field is null: a text that never occurs
# in a report stands in as the null marker, so a quoted "" stays an empty string.
READ_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with a declared schema (never inferred).

    A file whose values hold line breaks must be read by one task. A line with
    an odd number of quotes tells of one; other files are read in parts.
    """
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = lines.where(F.col("value").contains("\r") | (quotes % 2 != 0))
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", str(not broken.isEmpty()).lower())
        .option("enforceSchema", "false")
        .option("nullValue", READ_NULL_MARKER)
        .csv(path)
    )


def part_files(spark: SparkSession, path: str) -> list[str]:
    """The CSV part files of an export folder."""
    return [f for f in spark.read.text(path).inputFiles() if f.rsplit("/", 1)[-1].startswith("part-")]


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` computed for the actions inside the block, then release it.

    Blocks lost with an executor are recomputed from the plan, so this only
    saves work; it never changes results.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def write_csv_with_preview(report: DataFrame, path: str, n: int = 20, key: str = "Contract",
                           mode: str = "errorifexists") -> list[Row]:
    """Write a report as one CSV file and return its first ``n`` rows by ``key``
    (nulls first), computing the report once for both."""
    with persisted(report) as r:
        write_csv(r, path, mode)
        return r.orderBy(F.col(key).asc_nulls_first()).limit(n).collect()
