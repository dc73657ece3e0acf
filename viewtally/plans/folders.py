"""Reports straight from a folder of JSON day files, each exported as one CSV."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.categories import Categories
from ..functions.days import day_key, days_in_range, directory_of, parse_day_key
from ..operators import reports as ops
from ..session import fresh_dir
from ..sources.csv_export import read_csv, write_csv, write_csv_each
from ..sources.day_files import read_directory, read_tree, tree_day_files

KINDS = ("period", "stacked", "single-day")


def folder_report(spark: SparkSession, directory: str, cats: Categories, kind: str, start: str,
                  end: str | None = None, target: str | None = None, mode: str = "errorifexists",
                  allow_missing_days: bool = False) -> DataFrame:
    """The report over the day files ``<directory>/<yyyyMMdd>.json`` of a range, as exported.

    ``kind`` is one of KINDS; a single-day report takes no other end than its
    start. Fails naming the days without a file, unless they are allowed, and
    if ``target`` exists, unless another save mode is given.
    """
    end = end or start
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, got {kind!r}")
    if kind == "single-day" and end != start:
        raise ValueError(f"a single-day report covers one day, not {start} to {end}")
    target = target or fresh_dir(spark, "folder-report")
    log = cats.apply(read_directory(spark, directory, start, end, allow_missing_days))
    if kind == "period":
        report = ops.period_report(log, cats.spec)
    elif kind == "stacked":
        report = ops.stacked_report(log, cats.spec)
    else:
        report = ops.fill_zero(ops.single_day_report(log, cats.spec))
    write_csv(report, target, mode)
    return read_csv(spark, target, report.schema)


REPORT_KEYS = ("folder", "start_day", "report_kind")


def folder_reports(spark: SparkSession, root: str, cats: Categories, ranges: Sequence[tuple[str, str]],
                   target: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """The period and the stacked report of every folder below ``root`` for each range, as exported.

    All folders are read and summed together, so their number adds no jobs.
    Ranges differ in their first day. Each report is one CSV file in
    ``target/reports/folder=<folder>/start_day=<day>/report_kind=<kind>``.
    A folder without a file for each day of a range fails for that range alone:
    ``target/failed`` names the missing days.
    """
    target = target or fresh_dir(spark, "folder-reports")
    present = defaultdict(set)
    for path in tree_day_files(spark, root):
        folder, _, name = path.rpartition("/")
        present[folder].add(name[:8])
    whole, failed = [], []
    for folder, days in present.items():
        for start, end in ranges:
            gone = [d for d in map(day_key, days_in_range(start, end)) if d not in days]
            if gone:
                failed.append((folder, start, end, gone))
            else:
                whole.append((folder, parse_day_key(start), parse_day_key(end)))
    spark.createDataFrame(failed, "folder string, start string, end string, missing_days array<string>").write.mode(mode).json(f"{target}/failed")

    wanted = spark.createDataFrame(whole, "folder string, start_day date, end_day date")
    log = read_tree(spark, root).withColumn("folder", directory_of(F.col("file_path")))
    log = cats.apply(log.join(F.broadcast(wanted), "folder").where("log_date BETWEEN start_day AND end_day"))
    by = REPORT_KEYS[:2]
    reports = ops.period_report(log, cats.spec, by=by).withColumn("report_kind", F.lit("period")).unionByName(
        ops.stacked_report(log, cats.spec, by=by).withColumn("report_kind", F.lit("stacked")))
    keys = wanted.select("folder", "start_day", F.explode(F.array(F.lit("period"), F.lit("stacked"))).alias("report_kind"))
    schema = T.StructType([*ops.report_schema(cats.spec).fields, *keys.schema.fields])
    write_csv_each(reports.select(*schema.names), keys, f"{target}/reports", mode)
    return read_csv(spark, f"{target}/reports", schema).select(*REPORT_KEYS, *ops.report_schema(cats.spec).names)
