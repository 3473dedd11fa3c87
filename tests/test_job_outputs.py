"""What the registered job runs store and return, against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import plain_report
from tests.conftest import assert_same_rows, duck, sample_dirs
from tillroll.jobs import layout, loads, mart

CASES = [
    (mart.run_report_windows, mart.REPORT_WINDOWS_SQL),
    (loads.run_load_full_stores, loads.LOAD_FULL_STORES_SQL),
    (loads.run_load_full_coupons, loads.LOAD_FULL_COUPONS_SQL),
    (loads.run_load_full_promos, loads.LOAD_FULL_PROMOS_SQL),
    (loads.run_load_full_promo_types, loads.LOAD_FULL_PROMO_TYPES_SQL),
    (loads.run_load_range_traffic, loads.LOAD_RANGE_TRAFFIC_SQL),
    (loads.run_load_range_bills_head, loads.LOAD_RANGE_BILLS_HEAD_SQL),
    (loads.run_load_range_bills_item, loads.LOAD_RANGE_BILLS_ITEM_SQL),
    (loads.run_replace_range_facts, loads.REPLACE_RANGE_FACTS_SQL),
    (layout.run_bucketed_bill_layout, layout.BUCKETED_BILL_LAYOUT_SQL),
    (layout.run_dedup_facts, layout.DEDUP_FACTS_SQL),
]


@pytest.mark.parametrize("source", sample_dirs())
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_output_matches_sql(spark, source, run, sql):
    assert_same_rows(run(spark, source), duck(source).sql(sql).df())


def _stored(plain, start, end):
    """The facts dated in a range, as a load of that range leaves them."""
    dates = {"bills_head": "calday", "bills_item": "calday", "traffic": "date"}
    return plain | {name: plain_report.between(plain[name], column, start, end) for name, column in dates.items()}


def test_backfill_ends_with_the_report_of_all_months(spark):
    source, end = sample_dirs()[-1], dt.date(2021, 6, 30)
    stored = _stored(plain_report.load(source), dt.date(2021, 1, 1), end)
    got = mart.run_monthly_backfill(spark, source).where(F.col("report_end") == end).drop("report_end")
    assert_same_rows(got, plain_report.report(stored, end=end))
