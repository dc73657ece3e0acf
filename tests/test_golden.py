"""Golden tables worked out by hand for three small day files, read through
the JSON day-file reader. The records are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.tiny import CATALOG, rows_of
from viewtally.functions.categories import Categories, spec_from_rows
from viewtally.operators import audits as aud
from viewtally.operators import reports as ops
from viewtally.sources.day_files import read_day, read_range

CATS = Categories(spec_from_rows(CATALOG))

DAYS = {
    # All seven codes, an exact duplicate, and a contract seen only on an unknown app.
    "20240101": [
        ("A", "KPLUS", 10), ("A", "RELAX", 5), ("A", "CHANNEL", 20), ("A", "VOD", 7), ("B", "FIMS", 30),
        ("B", "FIMS", 30), ("B", "CHILD", 4), ("B", "SPORT", 6), ("C", "APP", 99),
    ],
    # A null in each field, a negative duration and a lower-case code.
    "20240102": [
        ("A", "KPLUS", 1), ("A", "FIMS", 2), ("A", "CHILD", None), ("B", "SPORT", -2), ("B", "vod", 8),
        ("B", None, 3), (None, "CHANNEL", 11),
    ],
    # A day with a single category.
    "20240103": [("A", "VOD", 50)],
}


def _json(value):
    return "null" if value is None else (f'"{value}"' if isinstance(value, str) else str(value))


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    for day, records in DAYS.items():
        lines = [
            '{"_source":{"Contract":%s,"AppName":%s,"TotalDuration":%s}}' % (_json(c), _json(a), _json(t))
            for c, a, t in records
        ]
        (d / f"{day}.json").write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(d)


def test_single_day_report(spark, landing):
    df = ops.fill_zero(ops.single_day_report(CATS.apply(read_day(spark, landing, "20240101")), CATS.spec))
    assert df.columns == ["Contract", "TVDuration", "Khác", "MovieDuration", "SportDuration", "RelaxDuration",
                          "ChildDuration"]
    assert rows_of(df) == sorted([("A", 15, 0, 0, 0, 27, 0), ("B", 0, 0, 60, 6, 0, 4), ("C", 0, 99, 0, 0, 0, 0)],
                                 key=repr)


def test_single_day_report_of_a_one_category_day(spark, landing):
    df = ops.fill_zero(ops.single_day_report(CATS.apply(read_day(spark, landing, "20240103")), CATS.spec))
    assert df.columns == ["Contract", "RelaxDuration"]
    assert rows_of(df) == [("A", 50)]


def test_stacked_report(spark, landing):
    df = ops.stacked_report(CATS.apply(read_range(spark, landing, "20240101", "20240102")), CATS.spec)
    assert rows_of(df) == sorted([
        ("A", 15, 0, 0, 0, 27), ("B", 0, 60, 4, 6, 0), ("C", 0, 0, 0, 0, 0),
        ("A", 1, 2, 0, 0, 0), ("B", 0, 0, 0, -2, 0), (None, 0, 0, 0, 0, 11),
    ], key=repr)


def test_period_report(spark, landing):
    df = ops.period_report(CATS.apply(read_range(spark, landing, "20240101", "20240102")), CATS.spec)
    assert rows_of(df) == sorted([
        ("A", 16, 2, 0, 0, 27), ("B", 0, 60, 4, 4, 0), ("C", 0, 0, 0, 0, 0), (None, 0, 0, 0, 0, 11),
    ], key=repr)


def test_fixed_reports_give_zeros_for_absent_categories(spark, landing):
    log = CATS.apply(read_day(spark, landing, "20240103"))
    assert rows_of(ops.period_report(log, CATS.spec)) == [("A", 0, 0, 0, 0, 50)]
    assert rows_of(ops.stacked_report(log, CATS.spec)) == [("A", 0, 0, 0, 0, 50)]


def test_reconciliation(spark, landing):
    raw = CATS.apply(read_range(spark, landing, "20240101", "20240102"))
    totals = ops.category_totals(raw)
    df = aud.reconcile(raw, totals, ops.report_from_totals(totals, CATS.spec), CATS.spec)
    assert rows_of(df) == sorted([
        ("A", 45, 45, 45, 0, True), ("B", 79, 79, 68, 11, True), ("C", 99, 99, 0, 99, True),
        (None, 11, 11, 11, 0, True),
    ], key=repr)


def test_counts_and_apps(spark, landing):
    log = read_range(spark, landing, "20240101", "20240103")
    per_day = {r.log_date: r.n_rows for r in aud.count_per_day(log).collect()}
    assert per_day == {dt.date(2024, 1, 1): 9, dt.date(2024, 1, 2): 7, dt.date(2024, 1, 3): 1}
    assert aud.distinct_apps(log).count() == 10
    assert tuple(aud.count_total(log).first()) == (17, 3)
