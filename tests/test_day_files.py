"""Reading JSON day files from a landing folder. The files and their lines are
made up for the tests, including the broken line."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.tiny import CATALOG, rows_of
from viewtally.functions.categories import Categories, spec_from_rows
from viewtally.operators import reports as ops
from viewtally.plans.folders import folder_reports
from viewtally.sources.day_files import (
    MissingDayFilesError,
    day_paths,
    read_day,
    read_day_files,
    read_directory,
    read_month,
    read_range,
    read_tree,
    tree_day_files,
)

CATS = Categories(spec_from_rows(CATALOG))

DAY_1 = [
    '{"_id":"r1","_source":{"Contract":"C1","Mac":"M1","AppName":"KPLUS","TotalDuration":10}}',
    '{"_id":"r2","_source":{"Contract":"C1","Mac":"M1","AppName":"FIMS","TotalDuration":"12"}}',
    '{"_id":"r3","_source":{"Contract":"C2","Mac":"M2","AppName":"VOD","TotalDuration":1.5}}',
    '{"_id":"r4","_source":{"Contract":"C2","AppName":"XYZ","TotalDuration":4,"Region":"N"}}',
    '{"_id":"r5","_source":{"Contract":"C3"',
]
DAY_3 = ['{"_id":"r6","_source":{"Contract":"C1","Mac":"M1","AppName":"SPORT","TotalDuration":3}}']


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    d = tmp_path_factory.mktemp("landing")
    (d / "20250601.json").write_text("\n".join(DAY_1) + "\n", encoding="utf-8")
    (d / "20250602.json").write_text("", encoding="utf-8")
    (d / "20250603.json").write_text("\n".join(DAY_3) + "\n", encoding="utf-8")
    (d / "20250604.json.tmp").write_text(DAY_3[0], encoding="utf-8")
    (d / "notes.txt").write_text("not a log", encoding="utf-8")
    return str(d)


def test_day_paths_cover_the_range():
    assert day_paths("/x/", "20240228", "20240301") == [
        "/x/20240228.json", "/x/20240229.json", "/x/20240301.json"]


def test_one_day_reads_with_declared_schema(spark, landing):
    df = read_day(spark, landing, "20250601")
    assert df.columns == ["log_date", "file_name", "_id", "Contract", "Mac", "AppName", "TotalDuration"]
    got = {r._id: r.TotalDuration for r in df.collect()}
    assert got == {"r1": 10, "r2": 12, "r3": None, "r4": 4, None: None}
    assert {r.log_date for r in df.collect()} == {dt.date(2025, 6, 1)}


def test_range_reads_every_day_once_and_empty_day_gives_no_rows(spark, landing):
    df = read_range(spark, landing, "20250601", "20250603")
    assert df.count() == len(DAY_1) + len(DAY_3)
    report = ops.period_report(CATS.apply(df), CATS.spec)
    assert rows_of(report) == sorted([("C1", 10, 12, 0, 3, 0), ("C2", 0, 0, 0, 0, 0), (None, 0, 0, 0, 0, 0)],
                                     key=repr)


def test_missing_day_fails(spark, landing):
    with pytest.raises(Exception):
        read_range(spark, landing, "20250601", "20250605").count()
    with pytest.raises(MissingDayFilesError, match="20250604"):
        read_directory(spark, landing, "20250601", "20250605")


def test_directory_scan_skips_other_files(spark, landing):
    df = read_directory(spark, landing, "20250601", "20250605", allow_missing_days=True)
    assert sorted({r.file_name for r in df.collect()}) == ["20250601.json", "20250603.json"]
    assert read_directory(spark, landing, "20250603", "20250603").count() == 1
    assert os.path.exists(os.path.join(landing, "20250604.json.tmp"))


def test_month_read_needs_every_day(spark, landing):
    with pytest.raises(Exception):
        read_month(spark, landing, "202506").count()


def test_empty_day_file_counts_zero_rows(spark, landing):
    from viewtally.operators.audits import count_per_day

    per_day = {r.log_date: r.n_rows for r in count_per_day(read_range(spark, landing, "20250601", "20250603"))
               .collect()}
    assert per_day == {dt.date(2025, 6, 1): len(DAY_1), dt.date(2025, 6, 2): 0, dt.date(2025, 6, 3): 1}


def test_duration_type_and_strict_reading(spark, landing):
    from viewtally.sources.day_files import read_day_files

    path = day_paths(landing, "20250601", "20250601")
    doubles = {r._id: r.TotalDuration for r in read_day_files(spark, path, duration_type="double").collect()}
    assert doubles["r3"] == 1.5 and doubles["r2"] == 12.0
    with pytest.raises(Exception, match="bad TotalDuration"):
        read_day_files(spark, path, on_bad_duration="fail").collect()
    assert read_day_files(spark, path, duration_type="double", on_bad_duration="fail").count() == len(DAY_1)
    with pytest.raises(ValueError):
        read_day_files(spark, path, duration_type="int")


def test_paths_are_as_written(spark, tmp_path):
    folder = tmp_path / "box 1%+ä"
    folder.mkdir()
    (folder / "20250601.json").write_text('{"_id": "a"}\n')
    found = read_day_files(spark, [str(folder)], keep_path=True).first()
    assert found.file_path.endswith("/box 1%+ä/20250601.json")


def test_tree_is_read_by_folder(spark, tmp_path):
    for folder in ("a", "b 1%/c"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "20250601.json").write_text(DAY_3[0] + "\n")
        (tmp_path / folder / "20250602.json").write_text("")
        (tmp_path / folder / "20259999.json").write_text(DAY_3[0])
        (tmp_path / folder / "notes.txt").write_text("not a log")
    for root in (str(tmp_path), f"file://{tmp_path}/"):
        assert [(r.file_path, r.log_date.day, r._id) for r in read_tree(spark, root).orderBy("file_path").collect()] == [
            ("a/20250601.json", 1, "r6"), ("b 1%/c/20250601.json", 1, "r6")]
        assert "b 1%/c/20250602.json" in tree_day_files(spark, root)


def test_rows_take_their_day_without_a_date_format(spark, tmp_path):
    for name in ("20240229", "20230229", "20250631"):
        (tmp_path / f"{name}.json").write_text(DAY_3[0] + "\n")
    rows = read_tree(spark, str(tmp_path))
    assert [r.log_date for r in rows.collect()] == [dt.date(2024, 2, 29)]
    assert "yyyyMMdd" not in rows._jdf.queryExecution().executedPlan().toString()


def test_reports_of_all_folders(spark, tmp_path):
    for folder, days in {"007": {1: DAY_1, 2: []}, "b": {1: DAY_3}, "c:1": {1: [], 2: []}}.items():
        (tmp_path / "in" / folder).mkdir(parents=True)
        for day, lines in days.items():
            (tmp_path / "in" / folder / f"2025060{day}.json").write_text("\n".join(lines))
    out = tmp_path / "out"
    got = folder_reports(spark, str(tmp_path / "in"), CATS, [("20250601", "20250602")], str(out))
    sums = [("C1", 10, 12, 0, 0, 0), ("C2", 0, 0, 0, 0, 0), (None, 0, 0, 0, 0, 0)]
    assert rows_of(got) == sorted([("007", dt.date(2025, 6, 1), kind, *row) for kind in ("period", "stacked") for row in sums], key=repr)
    assert [(r.folder, r.missing_days) for r in spark.read.json(f"{out}/failed").collect()] == [("b", ["20250602"])]
    parts = list((out / "reports").glob("*/*/*/part-*.csv"))  # the folder without rows has reports of a header only
    assert len(parts) == 4 and all(p.read_text().startswith("Contract,TVDuration,") for p in parts)
