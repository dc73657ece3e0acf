"""Report semantics on hand-built rows: exact matching, kept names, zeros,
null contracts, column order, day ranges and exports."""

from __future__ import annotations

import os

import pytest

from tests.tiny import record, rows_of, write_dir
from viewtally.functions.days import month_range, resolve_range
from viewtally.operators.versions import latest_versions
from viewtally.plans import reports, tables
from viewtally.plans.reports import MissingDaysError
from viewtally.session import fresh_dir
from viewtally.sources.csv_export import part_files
from viewtally.sources.tables import read_log

REPORT_COLUMNS = ["Contract", "TVDuration", "MovieDuration", "ChildDuration", "SportDuration", "RelaxDuration"]


@pytest.fixture(scope="module")
def tiny(tmp_path_factory):
    log = [
        record("a1", "20250601", "C1", "RELAX", 10),
        record("a1", "20250601", "C1", "RELAX", 10),  # exact repeat: summed twice
        record("a2", "20250601", "C1", "VOD", 5),
        record("a3", "20250601", "C1", "FIMS", -3),  # negative: summed
        record("a4", "20250601", "C1", "kplus", 100),  # wrong case: other
        record("a5", "20250601", "C1", " SPORT", 100),  # padded: other
        record("a6", "20250601", "C2", "XYZ", 7),  # only other rows: zeros
        record("a7", "20250601", None, "CHILD", 4),  # null contract: its own group
        record("a8", "20250601", None, None, 9),  # null app: other
        record("a9", "20250601", "C3", "KPLUS", None),  # null duration ignored
        record("b1", "20250602", "C1", "CHANNEL", 1),
        record("b2", "20250602", "C1", "CHILD", 2),
        record("b3", "20250602", "C4", "SPORT", 3, null_source=False),
        record("b4", "20250602", None, None, None, null_source=True),
    ]
    return write_dir(str(tmp_path_factory.mktemp("tiny")), log)


def test_period_report_values(spark, tiny):
    df = reports.report_period(spark, tiny, "20250601", "20250602")
    assert df.columns == REPORT_COLUMNS
    assert rows_of(df) == sorted([
        ("C1", 20, -3, 2, 0, 6),
        ("C2", 0, 0, 0, 0, 0),
        ("C3", 0, 0, 0, 0, 0),
        ("C4", 0, 0, 0, 3, 0),
        (None, 0, 0, 4, 0, 0),
    ], key=repr)


def test_relax_app_feeds_tv_column_and_television_feeds_relax_column(spark, tiny):
    row = [r for r in reports.report_period(spark, tiny, "20250601", "20250601").collect() if r.Contract == "C1"][0]
    assert row.TVDuration == 20  # RELAX
    assert row.RelaxDuration == 5  # VOD


def test_other_column_makes_columns_add_up(spark, tiny):
    df = reports.report_period_with_other(spark, tiny, "20250601", "20250602")
    row = [r for r in df.collect() if r.Contract == "C1"][0]
    assert row.OtherDuration == 200
    assert sum(row[1:]) == 20 + 5 - 3 + 100 + 100 + 1 + 2


def test_stacked_report_keeps_one_row_per_contract_and_day(spark, tiny):
    with_day = reports.report_stacked_with_day(spark, tiny, "20250601", "20250602")
    stacked = reports.report_stacked(spark, tiny, "20250601", "20250602")
    assert stacked.columns == REPORT_COLUMNS
    assert rows_of(stacked) == rows_of(with_day.drop("log_date"))
    assert with_day.where("Contract = 'C1'").count() == 2


def test_stacked_report_fails_naming_missing_days(spark, tiny):
    with pytest.raises(MissingDaysError, match="20250603"):
        reports.report_stacked(spark, tiny, "20250601", "20250603")
    assert reports.report_stacked(spark, tiny, "20250601", "20250603", allow_missing_days=True).count() == 7


@pytest.mark.parametrize("start,end", [("20250602", "20250601"), ("2025061", "20250601"),
                                       ("20250631", "20250701"), ("2025-06-01", "20250602")])
def test_bad_ranges_fail_before_any_job(start, end):
    with pytest.raises(ValueError):
        resolve_range(start, end)


def test_month_range_knows_leap_years():
    assert month_range("202402") == ("20240201", "20240229")
    assert month_range("202302") == ("20230201", "20230228")
    assert month_range("202506") == ("20250601", "20250630")
    with pytest.raises(ValueError):
        month_range("202513")


def test_single_day_report_columns_follow_binary_label_order(spark, tiny):
    df = reports.report_single_day(spark, tiny, "20250601")
    # Labels present on the day: Giải trí, Khác, Phim ảnh, Trẻ em, Truyền hình.
    assert df.columns == ["Contract", "TVDuration", "Khác", "MovieDuration", "RelaxDuration", "ChildDuration"]
    c2 = [r for r in df.collect() if r.Contract == "C2"][0]
    assert tuple(c2) == ("C2", 0, 7, 0, 0, 0)


def test_daily_runs_replace_a_rerun_day(spark, tiny):
    target = fresh_dir(spark, "stacked-test")
    once = tables.append_day_to_stacked(spark, tiny, "20250601", "20250602", reruns=(), target=target)
    first = rows_of(once)
    again = tables.append_day_to_stacked(spark, tiny, "20250602", "20250602", reruns=("20250601",),
                                         target=target)
    assert rows_of(again) == first
    assert first == rows_of(reports.report_stacked_with_day(spark, tiny, "20250601", "20250602"))


def test_merge_by_id_ignores_batching_reruns_and_compaction(spark, tiny):
    one = tables.upsert_log_records(spark, tiny, fresh_dir(spark, "merge-one"))
    root = fresh_dir(spark, "merge-two")
    tables.upsert_log_records(spark, tiny, root, "20250602", "20250602")
    assert tables.compact_records(spark, root) is not None
    assert tables.compact_records(spark, root) is None
    tables.upsert_log_records(spark, tiny, root, "20250601", "20250601")
    two = tables.upsert_log_records(spark, tiny, root)
    assert rows_of(one) == rows_of(two)
    assert one.count() == one.select("_id").distinct().count()
    tables.compact_records(spark, root)
    assert rows_of(tables.current_records(spark, root)) == rows_of(one)
    assert [r.TotalDuration for r in one.collect() if r._id == "a1"] == [10]


def test_merge_by_id_runs_one_job(spark, tiny):
    root, log = fresh_dir(spark, "merge-jobs"), read_log(spark, tiny)
    tables.merge_by_id(spark, log, root)
    tables.compact_records(spark, root)
    tables.merge_by_id(spark, log, root)
    spark.sparkContext.setJobGroup("merge-jobs", "one more merge")
    merged = tables.merge_by_id(spark, log, root)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows_of(merged) == rows_of(latest_versions(log.drop("log_date")))
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("merge-jobs")) == 1


def test_pivot_path_equals_conditional_sums(spark, sf001):
    from viewtally.operators import reports as ops
    from viewtally.sources.tables import read_categories, read_log

    cats = read_categories(spark, sf001)
    log = cats.apply(read_log(spark, sf001))
    totals = ops.category_totals(log)
    pivoted = ops.fill_zero(ops.rename_categories(ops.select_categories(ops.pivot_categories(totals), cats.spec),
                                                  cats.spec))
    want = ops.period_report(log, cats.spec)
    assert pivoted.columns == want.columns
    assert rows_of(pivoted) == rows_of(want)
    assert rows_of(ops.report_from_totals(totals, cats.spec)) == rows_of(want)


def test_appended_daily_reports_equal_the_stacked_report(spark, tiny):
    from viewtally.operators import reports as ops
    from viewtally.sources.tables import read_categories, read_log

    cats = read_categories(spark, tiny)
    log = cats.apply(read_log(spark, tiny))
    days = [r.log_date for r in log.select("log_date").distinct().collect()]
    daily = [ops.period_report(log.where(log.log_date == d), cats.spec) for d in days]
    assert rows_of(ops.union_reports(daily)) == rows_of(ops.stacked_report(log, cats.spec))


def test_duration_sum_overflow_fails_loudly(spark):
    from viewtally.functions.categories import Categories, spec_from_rows
    from viewtally.operators import reports as ops
    from tests.tiny import CATALOG

    cats = Categories(spec_from_rows(CATALOG))
    big = 2 ** 62
    df = spark.createDataFrame([("C1", "KPLUS", big), ("C1", "KPLUS", big)],
                               "Contract string, AppName string, TotalDuration bigint")
    with pytest.raises(Exception, match="OVERFLOW"):
        ops.period_report(cats.apply(df), cats.spec).collect()


def test_reports_export_one_csv_when_given_a_target(spark, tiny, tmp_path):
    for job, name in ((reports.report_period, "period"), (reports.report_stacked, "stacked")):
        target = str(tmp_path / name)
        back = job(spark, tiny, "20250601", "20250602", target=target)
        assert len(part_files(spark, target)) == 1
        assert rows_of(back) == rows_of(job(spark, tiny, "20250601", "20250602"))
        with pytest.raises(Exception):
            job(spark, tiny, "20250601", "20250602", target=target)


def test_large_catalog_join_path_matches_inline_mapping(spark, sf001):
    from viewtally.functions.categories import spec_from_catalog
    from viewtally.operators import reports as ops
    from viewtally.sources.tables import read_log, read_table

    catalog = read_table(spark, sf001, "app_catalog")
    inline = spec_from_catalog(catalog)
    joined = spec_from_catalog(catalog, max_codes=3)
    assert inline.catalog is None and joined.catalog is not None
    assert joined.spec.report_columns == inline.spec.report_columns
    log = read_log(spark, sf001)
    cols = ["log_date", "Contract", "AppName", "TotalDuration", "Category"]
    assert rows_of(joined.apply(log).select(*cols)) == rows_of(inline.apply(log).select(*cols))
    assert rows_of(ops.period_report(joined.apply(log), joined.spec)) == rows_of(
        ops.period_report(inline.apply(log), inline.spec))
