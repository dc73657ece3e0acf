"""Streaming jobs on hand-built arrivals: a stop and restart mid-stream must
neither lose nor double-count, and final states equal the batch answers.
All records here are made up for the tests."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from tests.tiny import CATALOG, VIEW_LOG_SCHEMA, record, rows_of
from viewtally.functions.categories import Categories, spec_from_rows
from viewtally.operators import reports as ops
from viewtally.operators.versions import first_arrivals
from viewtally.session import fresh_dir
from viewtally.sources.tables import VIEW_LOG_SCHEMA as SPARK_VIEW_LOG_SCHEMA
from viewtally.sources.tables import flatten_log
from viewtally.streaming import jobs, silence

CATS = Categories(spec_from_rows(CATALOG))

WAVE_1 = [
    record("a1", "20250601", "C1", "KPLUS", 10),
    record("a1", "20250601", "C1", "KPLUS", 10),
    record("a2", "20250601", "C2", "FIMS", 5),
    record("a3", "20250601", None, "VOD", 2),
]
WAVE_2 = [
    record("a1", "20250601", "C1", "KPLUS", 99, late_days=1),  # later re-send of a1
    record("b1", "20250602", "C1", "SPORT", 7, late_days=1),
    record("b2", "20250601", "C2", "CHILD", 4, late_days=3),  # late: after 2025-06-04 00:00
    record("b3", "20250601", "C2", "CHILD", 6, late_days=2),  # on time
    record("b4", "20250603", "C3", "XYZ", 1),
]


def _land(landing: str, name: str, rows: list[dict]) -> None:
    os.makedirs(landing, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema=VIEW_LOG_SCHEMA), os.path.join(landing, name))


def _batch_log(spark):
    rows = WAVE_1 + WAVE_2
    return flatten_log(spark.createDataFrame(rows, SPARK_VIEW_LOG_SCHEMA))


def _run_in_two_waves(spark, start, between=None):
    root = fresh_dir(spark, "stream-test")
    landing = f"{root}/landing"
    _land(landing, "part-1.parquet", WAVE_1)
    for q in start(root, landing):
        q.awaitTermination()
    if between is not None:
        between(root)
    _land(landing, "part-2.parquet", WAVE_2)
    for q in start(root, landing):
        q.awaitTermination()
    return root


def test_period_report_survives_restart(spark):
    root = _run_in_two_waves(spark, lambda root, landing: [
        jobs.period_report_stream(spark, landing, f"{root}/out", f"{root}/ckpt", CATS, max_files_per_trigger=1)])
    got = jobs.current_period_report(spark, f"{root}/out", CATS)
    want = ops.period_report(CATS.apply(_batch_log(spark)), CATS.spec)
    assert rows_of(got) == rows_of(want)


def test_compacted_period_report_reads_the_same(spark):
    root = _run_in_two_waves(spark, lambda root, landing: [
        jobs.period_report_stream(spark, landing, f"{root}/out", f"{root}/ckpt", CATS, max_files_per_trigger=1)],
        between=lambda root: jobs.compact_period_report(spark, f"{root}/out", CATS))
    before = rows_of(jobs.current_period_report(spark, f"{root}/out", CATS))
    last = jobs.compact_period_report(spark, f"{root}/out", CATS)
    assert last is not None
    assert jobs.compact_period_report(spark, f"{root}/out", CATS) == last
    assert rows_of(jobs.current_period_report(spark, f"{root}/out", CATS)) == before
    want = ops.period_report(CATS.apply(_batch_log(spark)), CATS.spec)
    assert before == rows_of(want)


def test_daily_report_drops_late_rows_into_side_table(spark):
    root = _run_in_two_waves(spark, lambda root, landing: [jobs.daily_report_stream(
        spark, landing, f"{root}/out", f"{root}/late", f"{root}/ckpt", CATS, max_files_per_trigger=1)])
    got = jobs.current_daily_report(spark, f"{root}/out", CATS)
    log = _batch_log(spark)
    on_time = log.where(~jobs.is_late(log["log_date"], log["ingest_ts"]))
    want = ops.stacked_report(CATS.apply(on_time), CATS.spec, keep_day=True)
    assert rows_of(got.select(*want.columns)) == rows_of(want)
    late = spark.read.parquet(f"{root}/late")
    assert [r._id for r in late.collect()] == ["b2"]


def test_daily_report_is_the_same_in_any_order(spark):
    # Made-up records, one dated a year ahead; each file is a batch, with a restart after each.
    files = [WAVE_1, WAVE_2, [record("f", "20260601", "C9", "VOD", 1)], [record("g", "20250602", "C1", "VOD", 3)]]
    reports = []
    for order in ([0, 1, 2, 3], [2, 3, 1, 0]):
        root = fresh_dir(spark, "stream-order-test")
        for i in order:
            _land(f"{root}/landing", f"part-{i}.parquet", files[i])
            jobs.daily_report_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/late", f"{root}/ckpt", CATS).awaitTermination()
        reports.append(rows_of(jobs.current_daily_report(spark, f"{root}/out", CATS)))
    log = flatten_log(spark.createDataFrame(sum(files, []), SPARK_VIEW_LOG_SCHEMA))
    want = ops.stacked_report(CATS.apply(log.where(~jobs.is_late(log["log_date"], log["ingest_ts"]))), CATS.spec, keep_day=True)
    assert reports[0] == reports[1] == rows_of(want.select("log_date", "Contract", *CATS.spec.report_columns))


def test_dedupe_passes_first_arrival_once(spark):
    root = _run_in_two_waves(spark, lambda root, landing: [
        jobs.dedupe_stream(spark, landing, f"{root}/out", f"{root}/ckpt", max_files_per_trigger=1)])
    got = jobs.current_first_arrivals(spark, f"{root}/out")
    log = _batch_log(spark).drop("log_date")
    assert rows_of(got) == rows_of(first_arrivals(log))
    assert [r.TotalDuration for r in got.collect() if r._id == "a1"] == [10]


def test_days_are_final_once_no_record_of_theirs_can_be_on_time(spark):
    # Made-up records over ten days; the last arrives at noon of the tenth.
    rows = [record(f"x{d}", f"202506{d:02d}", "C1", "KPLUS", 10 + d) for d in range(1, 11)]
    rows.append(record("z", "20250601", "C3", "VOD", 5, late_days=4))  # late: counts nowhere
    root = fresh_dir(spark, "stream-final-test")
    _land(f"{root}/landing", "part-1.parquet", rows)
    jobs.daily_report_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/late", f"{root}/ckpt", CATS).awaitTermination()
    final = jobs.final_daily_report(spark, f"{root}/out", f"{root}/late", CATS).collect()
    assert sorted((r.log_date.day, r.Contract, r.TVDuration) for r in final) == [(d, "C1", 10 + d) for d in range(1, 8)]


def _silences(rows: list[dict]) -> list[tuple]:
    """Every silence of over seven days, from all rows at once."""
    newest, out = max(r["ingest_ts"] for r in rows), []
    for contract in {r["_source"]["Contract"] for r in rows if r["_source"]} - {None}:
        seen = sorted({r["ingest_ts"] for r in rows if r["_source"] and r["_source"]["Contract"] == contract})
        out += [(contract, a, a + silence.SILENCE) for a, b in zip(seen, [*seen[1:], newest], strict=True) if b - a > silence.SILENCE]
    return sorted(out)


def test_silent_contracts_are_told_once(spark):
    # Made-up records: a contract that returns and falls silent again, one that is silent for seven days exactly, one that never stops.
    rows = [record("a", "20250601", "A", "VOD", 1), record("a", "20250601", "A", "VOD", 1), record("b", "20250612", "A", "VOD", 1),
            record("c", "20250602", "B", "VOD", 1), record("d", "20250609", "B", "VOD", 1), record("n", "20250601", None, "VOD", 1),
            *[record(f"e{d}", f"202506{d:02d}", "C", "VOD", 1) for d in range(1, 26, 3)], record("o", "20250601", "x", "VOD", 1, null_source=True)]
    rows.sort(key=lambda r: r["ingest_ts"])
    want = _silences(rows)
    assert len(want) == 3
    for cuts in ([len(rows)], [5, 9, len(rows)], range(1, len(rows) + 1, 4)):
        root, start = fresh_dir(spark, "stream-silence-test"), 0
        for i, stop in enumerate([*cuts, len(rows)]):
            if stop > start:
                _land(f"{root}/landing", f"part-{i}.parquet", rows[start:stop])
            silence.silence_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/ckpt").awaitTermination()
            start = stop
        assert rows_of(silence.current_alerts(spark, f"{root}/out")) == want


def test_streams_keep_small_states(spark):
    # Made-up records. Sessions are Spark's own; a first arrival is kept once, not again as its rank.
    root = fresh_dir(spark, "stream-state-test")
    _land(f"{root}/landing", "part-1.parquet", WAVE_1)
    query = silence.silence_stream(spark, f"{root}/landing", f"{root}/alerts", f"{root}/ckpt-1")
    query.awaitTermination()
    assert "session" in query.lastProgress["stateOperators"][0]["operatorName"].lower()
    query = jobs.dedupe_stream(spark, f"{root}/landing", f"{root}/firsts", f"{root}/ckpt-2")
    query.awaitTermination()
    assert "min_by" not in query._jsq.explainInternal(True)
