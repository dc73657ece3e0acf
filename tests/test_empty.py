"""Every job over an empty log returns an empty (or all-zero) result instead
of failing; validation errors still fire."""

from __future__ import annotations

import pytest

from tests.tiny import write_dir
from viewtally.plans import audits, reports


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_dir(str(tmp_path_factory.mktemp("empty")), [])


def test_count_total_of_empty_log(spark, empty_dir):
    assert tuple(audits.count_total(spark, empty_dir).first()) == (0, 0)


def test_stacked_report_of_empty_log_names_every_day(spark, empty_dir):
    with pytest.raises(ValueError, match="20250601"):
        reports.report_stacked(spark, empty_dir, "20250601", "20250602")
