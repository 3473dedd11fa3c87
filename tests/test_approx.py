"""Approximate queries against exact answers computed in DuckDB, within the
error each promises."""

from __future__ import annotations

import pytest

from tests.conftest import duck, sample_dirs
from tillroll.operators.sketches import misra_gries
from tillroll.plans import approx
from tillroll.sources.tables import read_retail


def _by_key(rows, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in rows}


@pytest.mark.parametrize("source", sample_dirs())
def test_receipts_within_error(spark, source):
    got = _by_key(approx.approx_receipts_by_store(read_retail(spark, source)).collect(),
                  ["plant", "month_start"], "receipts_est")
    exact = duck(source).sql("""
        SELECT rtrim(plant) AS plant, date_trunc('month', calday)::DATE AS month_start,
               count(DISTINCT billnum) AS n
        FROM bills_head WHERE plant IS NOT NULL AND calday IS NOT NULL GROUP BY 1, 2""").df()
    assert len(got) == len(exact)
    errors = [abs(got[(r.plant, r.month_start.date())] - r.n) / r.n for r in exact.itertuples()]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("source", sample_dirs())
def test_materials_within_error(spark, source):
    got = _by_key(approx.approx_materials_by_store(read_retail(spark, source)).collect(),
                  ["plant"], "materials_est")
    exact = duck(source).sql("""
        SELECT rtrim(h.plant) AS plant, count(DISTINCT bi.material) AS n
        FROM bills_item bi JOIN bills_head h ON h.billnum = bi.billnum
        WHERE h.plant IS NOT NULL GROUP BY 1""").df()
    errors = [abs(got[(r.plant,)] - r.n) / max(r.n, 1) for r in exact.itertuples()]
    assert max(errors) <= 0.05


@pytest.mark.parametrize("source", sample_dirs())
def test_quantile_ranks_within_one_percent(spark, source):
    got = {r["plant"]: r for r in approx.approx_bill_value_quantiles(read_retail(spark, source)).collect()}
    values = duck(source).sql("""
        WITH v AS (SELECT billnum, sum(netval + tax) AS value FROM bills_item
                   WHERE billnum IS NOT NULL GROUP BY 1 HAVING sum(netval + tax) IS NOT NULL),
        h AS (SELECT DISTINCT billnum, rtrim(plant) AS plant FROM bills_head
              WHERE plant IS NOT NULL AND billnum IS NOT NULL)
        SELECT h.plant, v.value::DOUBLE AS value FROM h JOIN v ON v.billnum = h.billnum""").df()
    for plant, grp in values.groupby("plant"):
        vals = sorted(grp["value"])
        n = len(vals)
        assert got[plant]["receipts"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            est = got[plant][col]
            below = sum(v < est for v in vals)
            at_most = sum(v <= est for v in vals)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


@pytest.mark.parametrize("source", sample_dirs())
def test_frequent_materials_guarantees(spark, source):
    tables = read_retail(spark, source)
    got = _by_key(approx.approx_frequent_materials(tables).collect(), ["material"], "lines_est")
    counts = duck(source).sql(
        "SELECT material, count(*) AS n FROM bills_item WHERE material IS NOT NULL GROUP BY 1").df()
    total = duck(source).sql("SELECT count(*) FROM bills_item").fetchall()[0][0]
    exact = {int(r.material): int(r.n) for r in counts.itertuples()}
    for material, n in exact.items():
        if n >= 0.01 * total:
            assert (material,) in got
        if n < 0.009 * total:
            assert (material,) not in got
    for (material,), est in got.items():
        assert exact[material] - 0.001 * total <= est <= exact[material]


def test_misra_gries_bound_on_skewed_rows(spark):
    """A hot item holding a third of the rows plus a long tail, over several partitions."""
    # Made-up product ids for the test.
    rows = [(1,)] * 3000 + [(i % 700 + 2,) for i in range(6000)]
    df = spark.createDataFrame(rows, "m long").repartition(6)
    k = 50
    est = {r["item"]: r["count"] for r in misra_gries(df, "m", k).collect()}
    exact = {}
    for (m,) in rows:
        exact[m] = exact.get(m, 0) + 1
    bound = len(rows) / (k + 1)
    for m, n in exact.items():
        assert n - bound <= est.get(m, 0) <= n


def test_large_ids_keep_all_digits(spark):
    """A NULL among ids beyond 2**53 must not round them."""
    from tillroll.operators.sketches import misra_gries

    rows = spark.createDataFrame([(9007199254740993,), (None,), (9007199254740993,)], "id long").coalesce(1)
    assert [tuple(r) for r in misra_gries(rows, "id", 10).collect()] == [(9007199254740993, 2)]
