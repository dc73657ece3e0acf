"""Loads that stop half-way, the daily report after them, corrections, retention
and folder reports. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from tests.tiny import CATALOG, rows_of, write_dir
from viewtally import cli
from viewtally.functions.categories import Categories, spec_from_rows
from viewtally.plans import reports
from viewtally.sources.day_files import MissingDayFilesError

CATS = Categories(spec_from_rows(CATALOG))
DAY_1, DAY_2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)


def _line(contract: str, app: str, duration) -> str:
    return (f'{{"_id":"x","_source":{{"Contract":"{contract}","Mac":"M","AppName":"{app}",'
            f'"TotalDuration":{duration}}}}}')


def test_folder_reports_from_the_command_line(spark, tmp_path):
    tables = write_dir(str(tmp_path / "tables"), [])
    days = tmp_path / "days"
    days.mkdir()
    (days / "20250601.json").write_text(_line("C1", "KPLUS", 5) + "\nbroken\n", encoding="utf-8")
    (days / "20250602.json").write_text(_line("C1", "KPLUS", '"6"') + "\n", encoding="utf-8")

    def run(kind: str, start: str, end: str) -> list[tuple]:
        out = str(tmp_path / f"{kind}-out")
        cli.main(["folder", "--tables", tables, "--days", str(days), "--kind", kind, "--start", start,
                  "--end", end, "--out", out], spark)
        return rows_of(spark.read.option("header", True).csv(out))

    assert run("period", "20250601", "20250602") == [("C1", "11", "0", "0", "0", "0"), (None, "0", "0", "0", "0", "0")]
    assert len(run("stacked", "20250601", "20250602")) == 3
    assert run("single-day", "20250602", "20250602") == [("C1", "6")]
    with pytest.raises(MissingDayFilesError, match="20250603"):
        run("period", "20250601", "20250603")
