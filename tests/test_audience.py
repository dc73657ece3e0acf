"""Audience jobs against their SQL and brute force, on the small tables and the dirty copy."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from viewtally.operators.baskets import app_combinations
from viewtally.sources.tables import read_categories, read_log


@pytest.fixture(params=["small", "dirty"])
def tables(request, sf001, odd):
    return sf001 if request.param == "small" else odd


def _rows(spark, tables) -> list:
    rows = read_categories(spark, tables).apply(read_log(spark, tables)).collect()
    return [r for r in rows if r.log_date]


def _series(rows) -> tuple[list[dt.date], dict]:
    """All days of the log, and per category the (duration, contracts) of each."""
    first, last = min(r.log_date for r in rows), max(r.log_date for r in rows)
    days = [first + dt.timedelta(i) for i in range((last - first).days + 1)]
    time, seen = Counter(), defaultdict(set)
    for r in rows:
        time[r.Category, r.log_date] += r.TotalDuration or 0
        seen[r.Category, r.log_date] |= {r.Contract} - {None}
    return days, {c: [(time[c, d], len(seen[c, d])) for d in days] for c in {r.Category for r in rows}}


def test_app_combinations_read_the_log_once(spark):
    # Made-up records: repeats, missing values, and an app in half of the baskets.
    days = [dt.date(2025, 6, 1), dt.date(2025, 6, 2)]
    rows = [(c, d, app) for c in ("A", "B") for d in days for app in ("VOD", "VOD", "SPORT", None)]
    rows += [("A", days[0], "CHILD"), ("B", days[0], "CHILD"), (None, days[0], "RELAX"), ("C", None, "RELAX")]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    log = spark.createDataFrame(rows, "Contract string, log_date date, AppName string")
    got = app_combinations(log.mapInArrow(counted, log.schema)).collect()
    assert {tuple(r.apps): r.n_baskets for r in got} == {
        ("SPORT", "VOD"): 4, ("CHILD", "VOD"): 2, ("CHILD", "SPORT"): 2, ("CHILD", "SPORT", "VOD"): 2}
    assert all(r.lift == 1 for r in got)
    assert read.value == len(rows)
    assert app_combinations(log.limit(0)).collect() == []


def _cheapest_split(values: list[int]) -> list[int]:
    """Try every split into periods of seven days or more."""
    n = len(values)
    price = np.mean(np.diff(values) ** 2) * math.log(n) if n > 1 else 0
    options = []
    for count in range(max(1, n // 7)):
        for cuts in itertools.combinations(range(7, n), count):
            ends = [0, *cuts, n]
            parts = [values[a:b] for a, b in itertools.pairwise(ends)]
            if count == 0 or min(map(len, parts)) >= 7:
                cost = sum(sum((v - np.mean(p)) ** 2 for v in p) for p in parts) + (count + 1) * price
                options.append((round(cost, 6), count, [0, *cuts]))
    return min(options)[2]
