"""Coupon and promotion queries against reference SQL and hand-computed rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.conftest import assert_same_rows, duck, sample_dirs
from tillroll import schemas
from tillroll.jobs import layout
from tillroll.plans import promotions
from tillroll.sources.tables import read_retail

CASES = [
    (promotions.unmatched_coupons, promotions.UNMATCHED_COUPONS_SQL),
    (promotions.promo_material_mismatch, promotions.PROMO_MATERIAL_MISMATCH_SQL),
    (promotions.coupon_fanout, promotions.COUPON_FANOUT_SQL),
    (promotions.promo_type_summary, promotions.PROMO_TYPE_SUMMARY_SQL),
]


@pytest.mark.parametrize("source", sample_dirs())
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, source, fn, sql):
    assert_same_rows(fn(read_retail(spark, source)), duck(source).sql(sql).df())


def _made_up(spark):
    """Two receipts at one store; one line carries two coupons.  All values are made up."""
    day = dt.date(2021, 1, 5)
    rows = {
        "stores": [("M001  ", "Main")], "promos": [("P1", "Ten off", 1, 7, 10), ("P2", "Double", 2, 7, 200)],
        "bills_head": [(1, "M001", day), (2, "M001 ", day)],
        "bills_item": [(1, 1, 7, 2, D("8.00"), D("2.00"), D("10.00"), day), (2, 1, 7, 1, D("4.00"), D("1.00"), D("5.00"), day),
                       (2, 2, 8, 1, D("1.00"), None, None, day)],
        "coupons": [("M001", "20210105", "C1 ", "P1  ", 7, 1), ("M001", "20210105", "C2", "P2", 7, 1), ("M001", None, "C3", None, 8, 2)],
        "traffic": [], "promo_types": [],
    }
    return {name: spark.createDataFrame(own, schemas.TABLES[name]) for name, own in rows.items()}


def test_coupons_of_one_line(spark):
    tables = _made_up(spark)
    usage = {r["coupon_promo"]: r for r in promotions.promo_usage(tables).collect()}
    assert {k: (r["receipts"], r["joined_rows"], r["gross"], r["discount"]) for k, r in usage.items()} == {
        "P1": (1, 1, D(10), D(10)), "P2": (1, 1, D(10), D(20))}
    (daily,) = promotions.promo_daily_discount(tables).collect()
    assert (daily["plant"], daily["discount"], daily["coupons"]) == ("M001", D(30), 2)
    lines = promotions.receipt_lines_enriched(tables).collect()
    assert sorted((r["billnum"], r["billitem"], r["coupon_num"] or "", r["coupon_promo"] or "", r["discount"] or 0) for r in lines) == [
        (1, 1, "C1", "P1", 10), (1, 1, "C2", "P2", 200), (2, 1, "", "", 0), (2, 2, "C3", "", 0)]


def test_no_enriched_lines_still_have_columns(spark, scratch_dir):
    for name, table in _made_up(spark).items():
        table.limit(0).write.parquet(f"{scratch_dir}/{name}.parquet")
    got = layout.run_receipt_lines_enriched(spark, scratch_dir)
    assert got.count() == 0 and got.columns[0] == "plant"
