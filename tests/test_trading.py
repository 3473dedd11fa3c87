"""Price levels, silent products, promotion uplift and the coupon ledger: DuckDB on the
samples, and small rows counted by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.conftest import assert_same_rows, duck, sample_dirs
from tillroll import schemas
from tillroll.plans import insights, ledger, trading

JAN = [dt.date(2021, 1, day) for day in range(1, 32)]


@pytest.mark.parametrize("source", sample_dirs())
@pytest.mark.parametrize("run, sql", [
    (trading.run_price_realization, trading.PRICE_REALIZATION_SQL),
    (trading.run_stockout_risk, trading.STOCKOUT_RISK_SQL),
    (insights.run_promo_uplift, insights.PROMO_UPLIFT_SQL),
    (ledger.run_coupon_ledger, ledger.COUPON_LEDGER_SQL)])
def test_against_sql(spark, source, run, sql):
    assert_same_rows(run(spark, source), duck(source).sql(sql).df())


def tables(spark, lines, heads, coupons=(), promos=(), stores=(("A  ", "a"), ("B", "b"))):
    """Retail tables; a line is (billnum, billitem, material, qty, gross, day)."""
    items = [(b, n, m, q, None if g is None else D(g), D(0), None, day) for b, n, m, q, g, day in lines]
    return {"bills_item": spark.createDataFrame(items, schemas.BILLS_ITEM),
            "bills_head": spark.createDataFrame(heads, schemas.BILLS_HEAD),
            "stores": spark.createDataFrame(list(stores), schemas.STORES),
            "coupons": spark.createDataFrame(list(coupons), schemas.COUPONS),
            "promos": spark.createDataFrame(list(promos), schemas.PROMOS)}


def test_regular_price_is_the_upper_median_of_lines(spark):
    """Prices 10, 10, 8 and 6: the upper median is 10, although most units went at 6."""
    lines = [(1, 1, 7, 1, 10, JAN[0]), (1, 2, 7, 3, 30, JAN[0]), (2, 1, 7, 1, 8, JAN[1]), (2, 2, 7, 100, 600, JAN[1]),
             (1, 3, 7, -1, -10, JAN[0]), (1, 4, 7, 1, None, JAN[0]), (1, 5, None, 1, 5, JAN[0]), (3, 1, 7, 1, 1, JAN[0])]
    heads = [(1, "A", JAN[0]), (2, "B ", JAN[1]), (3, "X", JAN[0])]
    got = {r["plant"]: r for r in trading.price_realization(tables(spark, lines, heads)).collect()}
    assert set(got) == {"A", "B"} and got["A"]["price_level"] == 1
    assert (got["B"]["revenue"], got["B"]["regular_value"]) == (608, 1010)


def test_silent_days_are_trading_days(spark):
    """Store A trades on four days; product 7 sells on the first two and then falls silent."""
    heads = [(n, "A", JAN[n]) for n in range(1, 4)] + [(9, "A ", JAN[20]), (1, "A", JAN[1])]
    lines = [(1, 1, 7, 3, 1, JAN[1]), (1, 1, 7, 3, 1, JAN[1]), (2, 1, 7, 1, 1, JAN[2]), (3, 1, 8, 1, 1, JAN[3]), (9, 1, 8, 1, 1, JAN[20]),
             (9, 2, 7, -1, 1, JAN[20])]
    got = {r["material"]: tuple(r)[2:] for r in trading.stockout_risk(tables(spark, lines, heads)).collect()}
    assert got == {7: (JAN[2], 2, 2, 0.25, 4.0), 8: (JAN[20], 2, 0, 1.0, 0.0)}


def test_uplift_counts_baskets_once(spark):
    """Two coupons on one basket and a repeated promotion change nothing."""
    heads = [(1, "A", JAN[0]), (2, "A", JAN[0]), (3, "B", JAN[0])]
    lines = [(1, 1, 7, 2, 10, JAN[0]), (1, 2, 7, 4, 20, JAN[0]), (2, 1, 7, 3, None, JAN[0]), (3, 1, 7, 1, 5, JAN[0]), (3, 2, 8, 9, 9, JAN[0])]
    coupons = [("A", None, n, "P ", 7, 1) for n in ("x", "y")] + [("A", None, "z", "unknown", 7, 2)]
    promos = [("P", None, 1, 7, 1)] * 2
    got = {r["plant"]: tuple(r)[2:] for r in insights.promo_uplift(tables(spark, lines, heads, coupons, promos)).collect()}
    assert got == {"A": (1, 6, 30, 1, 3, 0, 2.0), "B": (0, 0, 0, 1, 1, 5, None)}


def test_ledger_fills_gaps_and_takes_the_best_promotion(spark):
    heads = [(1, "B ", JAN[4]), (1, "A", JAN[5]), (2, None, None)]
    lines = [(1, None, 7, 1, 1, JAN[4]), (1, 2, 7, 1, 50, JAN[4]), (1, 2, 7, 1, 40, JAN[4]), (1, 1, 7, 1, None, JAN[4]), (2, 1, 7, 1, -10, None)]
    promos = [("p1", None, 1, 9, 3), ("P1 ", None, None, 9, 10), ("P2", None, 2, 9, 5), ("P2", None, 2, 9, 50), ("P3", None, 1, 9, None)]
    coupons = [(None, "someday", "c1", "P1", 7, 1), ("A ", "05.01.2021", "c1", "p1", 7, 1), ("A", "20210105", "c1 ", "P1", 7, 1),
               ("A", "2021-01-05", "c2", "P2", 7, 2), ("A", None, "c3", "P3", 7, 1), ("A", None, "c4", "P1", 8, 1), (None, None, None, None, None, None)]
    got = [tuple(r) for r in ledger.coupon_ledger(tables(spark, lines, heads, coupons, promos)).collect()]
    day = JAN[4]
    assert len(got) == 5 and set(got) == {
        ("A", day, "c1", "P1", 7, 1, 40, 4), ("A", day, "c2", "P2", 7, 2, -10, D("-0.5")), ("A", day, "c3", "P3", 7, 1, 40, None),
        ("A", day, "c4", "P1", 8, 1, None, None), (None,) * 8}
