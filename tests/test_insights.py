"""Restated report and promoted revenue share against DuckDB and pandas."""

from __future__ import annotations

import pytest

from tests import plain_report
from tests.conftest import assert_same_rows, duck, sample_dirs
from tillroll.plans import insights
from tillroll.sources.tables import read_retail


@pytest.mark.parametrize("source", sample_dirs())
def test_promo_revenue_share(spark, source):
    got = insights.promo_revenue_share(read_retail(spark, source))
    assert_same_rows(got, duck(source).sql(insights.PROMO_REVENUE_SHARE_SQL).df())


@pytest.mark.parametrize("source", sample_dirs())
def test_store_report_restated(spark, source):
    got = insights.store_report_restated(read_retail(spark, source)).toPandas()
    plain = plain_report.load(source)
    loaded = plain_report.report(plain)
    restated = plain_report.report(plain | {name: plain[name].drop_duplicates() for name in insights.FACTS})
    merged = loaded.merge(restated, on=["plant", "plant_txt"], how="outer", suffixes=("_l", "_r"))
    assert len(got) == len(merged)

    def store(row):
        return row.plant, row.plant_txt if isinstance(row.plant_txt, str) else None

    by_store = {store(row): row for row in merged.itertuples()}
    for row in got.itertuples():
        own = by_store[store(row)]
        assert float(row.revenue_restated) == pytest.approx(own.revenue_r)
        assert (row.bills_loaded, row.bills_restated) == (own.bills_num_l, own.bills_num_r)
