"""Plan shape and cross-job laws: one scan and one shuffle per fixed report,
filters and column pruning reaching the parquet scan, no Python in the hot
path, reconciliation catching a wrong report, and report requests agreeing
with the reports they ask for."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tests.tiny import rows_of
from viewtally.operators import audits as aud
from viewtally.operators import reports as ops
from viewtally.operators.versions import latest_versions
from viewtally.plans import audits, reports
from viewtally.plans import requests as request_jobs
from viewtally.sources.tables import read_categories, read_log


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.report_period, reports.report_stacked_with_day,
                                 reports.report_period_with_other])
def test_fixed_reports_scan_once_and_shuffle_once(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert plan.count("Exchange") == 1
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan


def test_period_report_pushes_the_day_range_and_prunes_fields(spark, sf001):
    plan = physical(reports.report_period(spark, sf001))
    assert "GreaterThanOrEqual(file_name,20250601)" in plan
    assert "LessThan(file_name,20250701)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "Mac" not in scan and "ingest_ts" not in scan and "_id" not in scan


def test_contract_lookup_reaches_the_scan(spark, sf001):
    plan = physical(reports.filter_log(spark, sf001))
    assert "EqualTo(_source.Contract,PUB0000001)" in plan


def test_audits_notice_a_broken_report_job(spark, sf001, monkeypatch):
    sound = ops.period_report
    monkeypatch.setattr(ops, "period_report", lambda *a, **k: sound(*a, **k).withColumn("TVDuration", F.col("TVDuration") + 1))
    with pytest.raises(aud.UnbalancedError):
        audits.reconcile(spark, sf001)
    assert audits.reconcile_stacked_period(spark, sf001).where(~F.col("equal")).count() > 0


def test_reconcile_flags_a_tampered_report(spark, sf001):
    cats = read_categories(spark, sf001)
    raw = cats.apply(read_log(spark, sf001))
    totals = ops.category_totals(raw)
    report = ops.period_report(raw, cats.spec)
    good = aud.reconcile(raw, totals, report, cats.spec)
    assert good.where(~F.col("balanced")).count() == 0
    aud.assert_balanced(good)
    victim = report.where(F.col("Contract").isNotNull()).orderBy("Contract").first().Contract
    tampered = report.withColumn(
        "TVDuration", F.when(F.col("Contract") == victim, F.col("TVDuration") + 1).otherwise(F.col("TVDuration")))
    bad = aud.reconcile(raw, totals, tampered, cats.spec)
    assert [r.Contract for r in bad.where(~F.col("balanced")).collect()] == [victim]
    with pytest.raises(aud.UnbalancedError):
        aud.assert_balanced(bad)


def test_request_rows_equal_the_reports_they_ask_for(spark, sf001):
    out = request_jobs.report_request_outcomes(spark, sf001)
    rows = request_jobs.request_report_rows(spark, sf001)
    ok = out.where("status = 'ok'").orderBy("request_id").collect()
    period = next(r for r in ok if r.kind == "period")
    stacked = next(r for r in ok if r.kind == "stacked")
    s, e = period.start_date.strftime("%Y%m%d"), period.end_date.strftime("%Y%m%d")
    want = reports.report_period(spark, sf001, s, e)
    got = rows.where(F.col("request_id") == period.request_id).select(*want.columns)
    assert rows_of(got) == rows_of(want)
    s, e = stacked.start_date.strftime("%Y%m%d"), stacked.end_date.strftime("%Y%m%d")
    want = reports.report_stacked_with_day(spark, sf001, s, e)
    got = rows.where(F.col("request_id") == stacked.request_id).select(*want.columns)
    assert rows_of(got) == rows_of(want)


def test_request_runner_honours_save_modes_on_rerun(spark, sf001):
    from viewtally.session import fresh_dir

    target = fresh_dir(spark, "requests-test")
    first = {r.request_id: (r.status, r.save_mode) for r in request_jobs.run_report_requests(spark, sf001, target).collect()}
    counts_1 = {r.request_id: r["count"] for r in
                request_jobs.read_request_reports(spark, target).groupBy("request_id").count().collect()}
    assert {s for s, _ in first.values()} >= {"written", "replaced", "appended"}
    second = {r.request_id: r.status for r in request_jobs.run_report_requests(spark, sf001, target).collect()}
    counts_2 = {r.request_id: r["count"] for r in
                request_jobs.read_request_reports(spark, target).groupBy("request_id").count().collect()}
    expected_status = {"overwrite": "replaced", "append": "appended", "error": "target_exists",
                       "ignore": "ignored"}
    for rid, (status, mode) in first.items():
        if status not in ("written", "replaced", "appended"):
            assert second[rid] == status
            assert rid not in counts_2
            continue
        assert second[rid] == expected_status[mode]
        factor = 2 if mode == "append" else 1
        assert counts_2.get(rid, 0) == factor * counts_1.get(rid, 0)


def test_kept_request_reports_read_back_as_computed(spark, sf001):
    from viewtally.session import fresh_dir

    target = fresh_dir(spark, "requests-readback")
    outcomes = request_jobs.run_report_requests(spark, sf001, target)
    assert outcomes.where("status IN ('written', 'replaced', 'appended')").count() > 0
    kept = request_jobs.read_request_reports(spark, target)
    computed = request_jobs.request_report_rows(spark, sf001)
    assert kept.columns == computed.columns
    assert rows_of(kept) == rows_of(computed)


def test_a_replaced_request_has_only_its_new_report(spark, tmp_path):
    # Made-up log and requests; the first request changes its kind, the others ask for one range.
    from tests.tiny import record, write_dir
    from viewtally.session import fresh_dir

    base = write_dir(str(tmp_path / "tables"), [record(f"r{d}", f"2025060{d}", "C1", "KPLUS", d) for d in (1, 2, 3)])
    target = fresh_dir(spark, "requests-replaced")

    def run(kind: str) -> dict:
        rows = [(1, kind, "20250601", "20250603", "overwrite"), *[(i, "period", "20250601", "20250603", "ignore") for i in (2, 3, 4)]]
        schema = "request_id bigint, report_kind string, start_day string, end_day string, save_mode string"
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{base}/report_requests.parquet")
        request_jobs.run_report_requests(spark, base, target)
        found = request_jobs.read_request_reports(spark, target).collect()
        return {i: sorted(r.TVDuration for r in found if r.request_id == i) for i in (1, 2, 3, 4)}

    assert run("stacked") == {1: [1, 2, 3], 2: [6], 3: [6], 4: [6]}
    assert run("period") == {1: [6], 2: [6], 3: [6], 4: [6]}
    assert run("single_day") == {1: [6], 2: [6], 3: [6], 4: [6]}  # invalid: three days
    # the range was summed once for each run that needed it
    assert spark.read.parquet(f"{target}/period").count() == 2


def test_latest_versions_shuffle_each_value_once(spark, sf001):
    plan = latest_versions(read_log(spark, sf001).drop("log_date"))._jdf.queryExecution().executedPlan().toString()
    assert "max(struct(" in plan and "max_by" not in plan
