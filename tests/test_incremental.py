"""The incrementally maintained report equals the report recomputed from the
origin (footfall limited to the months folded in), and re-adding a month
changes nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import plain_report
from tests.conftest import assert_same_rows, sample_dirs
from tillroll.jobs import incremental
from tillroll.operators import storage
from tillroll.sources.tables import read_retail


@pytest.mark.parametrize("source", sample_dirs())
def test_incremental_equals_recomputed(spark, source, scratch_dir):
    tables = read_retail(spark, source)
    months = [dt.date(2021, 1, 1), dt.date(2021, 2, 1), dt.date(2021, 3, 1)]
    for m in months:
        incremental.add_month(spark, tables, scratch_dir, m)
    incremental.add_month(spark, tables, scratch_dir, months[1])
    got = incremental.cumulative_report(spark, tables["stores"], scratch_dir, months[-1])
    plain, end = plain_report.load(source), dt.date(2021, 3, 31)
    plain["traffic"] = plain_report.between(plain["traffic"], "date", months[0], end)
    assert_same_rows(got, plain_report.report(plain, end=end))


@pytest.mark.parametrize("source", sample_dirs())
def test_months_are_folded_together(spark, source, scratch_dir):
    """New months are added by one write, and each month's report equals the recomputed one."""
    tables = read_retail(spark, source)
    months = [dt.date(2021, 2, 1), dt.date(2021, 3, 1)]
    incremental.add_month(spark, tables, scratch_dir, dt.date(2021, 1, 1))
    got = incremental.update(spark, tables, scratch_dir, months)
    assert storage.latest_version(spark, f"{scratch_dir}/receipts") == 2
    for end in (dt.date(2021, 2, 28), dt.date(2021, 3, 31)):
        plain = plain_report.load(source)
        plain["traffic"] = plain_report.between(plain["traffic"], "date", dt.date(2021, 1, 1), end)
        assert_same_rows(got.where(got.report_end == end).drop("report_end"), plain_report.report(plain, end=end))
