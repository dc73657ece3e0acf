"""Command-line entry point for the batch jobs, for use under spark-submit.

    python -m viewtally period    --tables DIR --start 20250601 --end 20250630 --out PATH
    python -m viewtally stacked   --tables DIR --start 20250601 --end 20250630 --out PATH [--allow-missing-days]
    python -m viewtally single-day --tables DIR --day 20250601 --out PATH
    python -m viewtally reconcile --tables DIR --start 20250601 --end 20250630 --out PATH
    python -m viewtally ingest    --tables DIR --out PATH
    python -m viewtally requests  --tables DIR --out PATH
    python -m viewtally folder    --tables DIR --days DIR --kind period --start 20250601 --end 20250630 --out PATH

Reports are written as one CSV file with a header; the other jobs write
parquet folders. ``folder`` reads JSON day files, ``<days>/<yyyyMMdd>.json``, and takes
only the app catalog from the tables. ``--mode`` is Spark's save mode (default: fail if the output
exists). The session comes from spark-submit (or ``getOrCreate``).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from .operators.audits import assert_balanced
from .plans import audits, folders, ingest, reports, requests
from .plans.common import DEFAULT_END, DEFAULT_START
from .sources.csv_export import SAVE_MODES, write_csv
from .sources.tables import read_categories


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewtally", description="Viewing-log reports on Spark.")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, dated: bool = True) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        p.add_argument("--out", required=True, help="output path")
        p.add_argument("--mode", default="errorifexists", choices=SAVE_MODES, help="save mode of the output")
        if dated:
            p.add_argument("--start", default=DEFAULT_START, help="first day, yyyyMMdd")
            p.add_argument("--end", default=DEFAULT_END, help="last day, yyyyMMdd (inclusive)")
        return p

    job("period", "period report: per contract over the range")
    job("stacked", "stacked report: per contract and day").add_argument(
        "--allow-missing-days", action="store_true", help="do not fail on days without data")
    job("single-day", "single-day report, a column per category present", dated=False).add_argument(
        "--day", default=DEFAULT_START, help="the day, yyyyMMdd")
    job("reconcile", "follow every contract through raw log, category totals and period report")
    job("ingest", "parse landed lines into record and quarantine tables", dated=False)
    job("requests", "answer every report request into kept tables", dated=False)
    folder = job("folder", "report over a folder of JSON day files")
    folder.add_argument("--days", required=True, help="folder holding <yyyyMMdd>.json")
    folder.add_argument("--kind", default="period", choices=folders.KINDS, help="kind of report")
    folder.add_argument("--allow-missing-days", action="store_true", help="do not fail on days without a file")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one job; returns the process exit code."""
    args = _parser().parse_args(argv)
    own_session = spark is None
    spark = spark or SparkSession.builder.appName(f"viewtally-{args.job}").getOrCreate()
    try:
        if args.job == "period":
            reports.report_period(spark, args.tables, args.start, args.end, target=args.out, mode=args.mode)
        elif args.job == "stacked":
            reports.report_stacked(spark, args.tables, args.start, args.end, args.allow_missing_days,
                                   target=args.out, mode=args.mode)
        elif args.job == "single-day":
            write_csv(reports.report_single_day(spark, args.tables, args.day), args.out, args.mode)
        elif args.job == "reconcile":
            audits.reconcile(spark, args.tables, args.start, args.end).write.mode(args.mode).parquet(args.out)
            assert_balanced(spark.read.parquet(args.out))
        elif args.job == "ingest":
            ingest.ingest_day_files(spark, args.tables, target=args.out)
        elif args.job == "requests":
            requests.run_report_requests(spark, args.tables, target=args.out)
        elif args.job == "folder":
            folders.folder_report(spark, args.days, read_categories(spark, args.tables), args.kind, args.start,
                                  args.end, args.out, args.mode, args.allow_missing_days)
        return 0
    finally:
        if own_session:
            spark.stop()
