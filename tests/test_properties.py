"""Property tests: on random small logs, the reports equal a plain-Python
brute force, and neither row order nor partitioning changes them. The rows
are generated for the tests."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.tiny import CATALOG
from viewtally.functions.categories import Categories, spec_from_rows
from viewtally.operators import reports as ops

CATS = Categories(spec_from_rows(CATALOG))
COLUMN_OF = {code: column for code, _, column, _ in CATALOG}
COLUMNS = ["TVDuration", "MovieDuration", "ChildDuration", "SportDuration", "RelaxDuration"]

contracts = st.sampled_from(["C1", "C2", "c1", "C1 ", None, "Hà Nội"])
apps = st.sampled_from([code for code, *_ in CATALOG] + ["kplus", " VOD", "XYZ", None])
durations = st.one_of(st.none(), st.integers(min_value=-50, max_value=10_000))
days = st.sampled_from(["2025-06-01", "2025-06-02", "2025-06-03"])
rows = st.lists(st.tuples(days, contracts, apps, durations), min_size=0, max_size=40)


def brute_period(log_rows, keep_day=False):
    out = defaultdict(lambda: dict.fromkeys(COLUMNS, 0))
    for day, contract, app, duration in log_rows:
        key = (day, contract) if keep_day else contract
        cell = out[key]
        if app in COLUMN_OF and duration is not None:
            cell[COLUMN_OF[app]] += duration
    result = []
    for key, cell in out.items():
        head = [str(key[0]), key[1]] if keep_day else [key]
        result.append(tuple(head + [cell[c] for c in COLUMNS]))
    return sorted(result, key=repr)


def spark_rows(df):
    return sorted((tuple(str(v) if k == "log_date" else v for k, v in r.asDict().items()) for r in df.collect()),
                  key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log_rows=rows, parts=st.integers(min_value=1, max_value=5))
def test_reports_equal_brute_force_under_any_partitioning(spark, log_rows, parts):
    df = spark.createDataFrame(
        log_rows, "day string, Contract string, AppName string, TotalDuration bigint"
    ).selectExpr("to_date(day) AS log_date", "Contract", "AppName", "TotalDuration")
    shuffled = df.repartition(parts)
    categorized = CATS.apply(shuffled)
    assert spark_rows(ops.period_report(categorized, CATS.spec)) == brute_period(log_rows)
    assert spark_rows(ops.stacked_report(categorized, CATS.spec, keep_day=True)) == brute_period(log_rows, True)


def test_reports_with_a_hot_contract_equal_brute_force(spark):
    # Made-up rows: one contract holds a third of them, spread over many partitions.
    import random

    rng = random.Random(11)
    codes = [code for code, *_ in CATALOG] + ["XYZ", None]
    log_rows = []
    for i in range(3000):
        contract = "HOT" if i % 3 == 0 else f"C{rng.randrange(200)}"
        log_rows.append((f"2025-06-0{1 + i % 3}", contract, rng.choice(codes), rng.randrange(-5, 500)))
    df = spark.createDataFrame(
        log_rows, "day string, Contract string, AppName string, TotalDuration bigint"
    ).selectExpr("to_date(day) AS log_date", "Contract", "AppName", "TotalDuration").repartition(16)
    categorized = CATS.apply(df)
    assert spark_rows(ops.period_report(categorized, CATS.spec)) == brute_period(log_rows)
    assert spark_rows(ops.stacked_report(categorized, CATS.spec, keep_day=True)) == brute_period(log_rows, True)
