"""Queries on tables that count as large: rows are dealt by receipt over tasks in
proportion to the lines, and the results stay those of the reference SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck, sample_dirs
from tillroll.operators.mart import store_lines
from tillroll.plans import cube, insights, promotions
from tillroll.sources import tables

PROMO_DAILY_DISCOUNT_SQL = """
SELECT rtrim(s.plant) AS plant, i.calday,
       CAST(sum(CASE WHEN p.promo_type = 1 THEN p.discount ELSE (p.discount // 100) * (i.netval + i.tax) END) AS DECIMAL(38,4)) AS discount,
       count(DISTINCT c.coupon_num) AS coupons
FROM stores s JOIN bills_head h ON rtrim(s.plant) = rtrim(h.plant) JOIN bills_item i ON i.billnum = h.billnum
JOIN coupons c ON c.bill = i.billnum AND c.material = i.material
JOIN promos p ON rtrim(p.coupon_promo) = rtrim(c.coupon_promo)
WHERE i.calday IS NOT NULL GROUP BY 1, 2
"""


@pytest.fixture()
def large(monkeypatch):
    """Tasks take so few rows that the sample tables need many."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 250)


def test_tasks_follow_the_lines(spark, large):
    """Twice the lines are joined by twice the tasks, none with more lines than before."""
    t = tables.read_retail(spark, sample_dirs()[0])
    lines = t["bills_item"].count()
    once = store_lines(t["bills_item"], t["bills_head"], t["stores"])
    twice = store_lines(t["bills_item"].unionByName(t["bills_item"]), t["bills_head"], t["stores"])
    assert once.rdd.getNumPartitions() == -(-lines // 250)
    assert twice.rdd.getNumPartitions() == -(-2 * lines // 250)


def _check(spark, run, sql):
    for source in sample_dirs():
        assert_same_rows(run(spark, source), duck(source).sql(sql).df())


def test_sales_cube(spark, large):
    _check(spark, cube.run_sales_cube, cube.SALES_CUBE_SQL)


def test_promo_daily_discount(spark, large):
    _check(spark, promotions.run_promo_daily_discount, PROMO_DAILY_DISCOUNT_SQL)


def test_promo_revenue_share(spark, large):
    _check(spark, insights.run_promo_revenue_share, insights.PROMO_REVENUE_SHARE_SQL)
