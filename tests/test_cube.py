"""The sales cube and the assortment's classes: hand-counted rows, and DuckDB on the samples."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, duck, sample_dirs
from tillroll import schemas
from tillroll.plans import cube

JAN, FEB = dt.date(2021, 1, 5), dt.date(2021, 2, 1)


@pytest.mark.parametrize("source", sample_dirs())
def test_against_sql(spark, source):
    assert_same_rows(cube.run_sales_cube(spark, source), duck(source).sql(cube.SALES_CUBE_SQL).df())
    assert_same_rows(cube.run_assortment_abc(spark, source), duck(source).sql(cube.ASSORTMENT_ABC_SQL).df())


def test_every_level_by_hand(spark):
    """Receipt 1 has two products and a late line, receipt 2 a line without product or day."""
    stores = spark.createDataFrame([("A ", "a"), ("B", "b")], schemas.STORES)
    heads = spark.createDataFrame([(1, "A", JAN), (2, "B", JAN), (3, "X", JAN)], schemas.BILLS_HEAD)
    lines = [(1, 10, 2, 100, JAN), (1, 10, 1, 50, FEB), (1, 11, 1, None, JAN), (2, 10, 1, 70, JAN), (2, None, 3, 5, None), (3, 10, 9, 999, JAN)]
    items = spark.createDataFrame([(b, 1, m, q, v, 0 if v else None, v, d) for b, m, q, v, d in lines],
                                  "billnum long, billitem long, material long, qty long, netval int, tax int, rpa_sat int, calday date")
    items = items.selectExpr("billnum", "billitem", "material", "qty", *(f"CAST({c} AS DECIMAL(17,2)) AS {c}" for c in ("netval", "tax", "rpa_sat")), "calday")
    got = {tuple(r[:6]): (r["revenue"], r["units"], r["receipts"])
           for r in cube.sales_cube({"stores": stores, "bills_head": heads, "bills_item": items}).collect()}
    jan, feb, no, yes = dt.date(2021, 1, 1), dt.date(2021, 2, 1), False, True
    assert got[None, None, None, yes, yes, yes] == (225, 8, 2)
    assert got[jan, None, None, no, yes, yes] == (170, 4, 2) and got[None, None, None, no, yes, yes] == (5, 3, 1)
    assert got[None, "A", None, yes, no, yes] == (150, 4, 1) and got[None, "B", None, yes, no, yes] == (75, 4, 1)
    assert got[None, None, 10, yes, yes, no] == (220, 4, 2) and got[None, None, None, yes, yes, no] == (5, 3, 1)
    assert got[feb, "A", None, no, no, yes] == (50, 1, 1) and got[jan, None, 10, no, yes, no] == (170, 3, 2)
    assert got[None, "A", 10, yes, no, no] == (150, 3, 1) and got[jan, "A", 11, no, no, no] == (None, 1, 1)
    assert len(got) == 5 + 4 + 4 + 4 + 3 + 2 + 3 + 1


def test_classes_by_hand(spark):
    """Ties share a class, a best seller is always A, and returned or unpriced products are C."""
    values = {1: 79, 2: 10, 3: 10, 4: 1, 5: 0, 6: -50, 7: None}
    items = spark.createDataFrame([(k, v) for k, v in values.items()], "material long, v int").selectExpr(
        "material", "CAST(v AS DECIMAL(17,2)) AS netval", "CAST(0 AS DECIMAL(17,2)) AS tax")
    got = {r["material"]: (r["share_before"], r["abc_class"]) for r in cube.assortment_abc(items).collect()}
    assert got == {1: (0.0, "A"), 2: (0.79, "A"), 3: (0.79, "A"), 4: (0.99, "C"), 5: (1.0, "C"), 6: (1.0, "C"), 7: (1.0, "C")}
    losses = cube.assortment_abc(items.where("material > 4")).collect()
    assert {(r["share_before"], r["abc_class"]) for r in losses} == {(None, "C")}
