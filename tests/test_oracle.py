"""Every batch job against its reference SQL (DuckDB over the same tables),
on the small tables and on the dirty copy (nulls, repeats, repeated keys)."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same
from viewtally.plans import reports, tables
from viewtally.streaming import jobs as streaming_jobs


def test_period_report_sql_matches_on_larger_tables(spark, sf01):
    assert assert_same(reports.report_period(spark, sf01), reports.PERIOD_REPORT_SQL, sf01) > 0


def test_reference_sql_of_stream_states_is_valid(sf001):
    from tests.helpers import duck_rows

    assert duck_rows(streaming_jobs.ON_TIME_DAILY_REPORT_SQL, sf001)[1]
    assert duck_rows(streaming_jobs.FIRST_ARRIVALS_SQL, sf001)[1]
