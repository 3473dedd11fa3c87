"""Footfall, quality and profiling queries against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, sample_dirs
from tillroll.plans import footfall, profiling, quality
from tillroll.sources.tables import read_retail

CASES = [
    (footfall.traffic_by_store, footfall.TRAFFIC_BY_STORE_SQL),
    (footfall.store_footfall_daily, footfall.STORE_FOOTFALL_DAILY_SQL),
    (footfall.footfall_hourly_profile, footfall.FOOTFALL_HOURLY_PROFILE_SQL),
    (footfall.footfall_missing_hours, footfall.FOOTFALL_MISSING_HOURS_SQL),
    (footfall.footfall_anomalies, footfall.FOOTFALL_ANOMALIES_SQL),
    (footfall.daily_conversion, footfall.DAILY_CONVERSION_SQL),
    (quality.key_padding_audit, quality.KEY_PADDING_AUDIT_SQL),
    (quality.stores_without_sales, quality.STORES_WITHOUT_SALES_SQL),
    (quality.orphan_lines, quality.ORPHAN_LINES_SQL),
    (quality.heads_without_lines, quality.HEADS_WITHOUT_LINES_SQL),
    (quality.unknown_store_receipts, quality.UNKNOWN_STORE_RECEIPTS_SQL),
    (quality.date_mismatch_lines, quality.DATE_MISMATCH_LINES_SQL),
    (quality.line_value_check, quality.LINE_VALUE_CHECK_SQL),
    (quality.duplicate_fact_rows, quality.DUPLICATE_FACT_ROWS_SQL),
    (quality.load_reconciliation, quality.LOAD_RECONCILIATION_SQL),
    (profiling.distribution_histogram, profiling.DISTRIBUTION_HISTOGRAM_SQL),
    (profiling.skew_coefficient, profiling.SKEW_COEFFICIENT_SQL),
    (profiling.heavy_keys, profiling.HEAVY_KEYS_SQL),
]


@pytest.mark.parametrize("source", sample_dirs())
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, source, fn, sql):
    assert_same_rows(fn(read_retail(spark, source)), duck(source).sql(sql).df())


def test_skew_of_known_counts(spark):
    """Bucket counts 10, 20, 30, 0 give a coefficient of variation of about 86.07."""
    counts = spark.createDataFrame([(0, 10), (1, 20), (2, 30), (3, 0)], "bucket int, rows long")
    got = counts.agg((100 * F.stddev_samp("rows") / F.avg("rows")).alias("s")).first()["s"]
    assert got == pytest.approx(86.0663, abs=1e-3)


@pytest.mark.parametrize("source", sample_dirs())
def test_forecast_shape(spark, source):
    out = footfall.footfall_forecast(read_retail(spark, source))
    rows = out.collect()
    assert rows, "a forecast for every store with readings"
    assert all(r["forecast_visitors"] is None or r["forecast_visitors"] >= 0 for r in rows)
    per_store = {}
    for r in rows:
        per_store.setdefault(r["plant"], set()).add(r["forecast_date"])
    assert all(len(days) == footfall.FORECAST_DAYS for days in per_store.values())


def test_forecast_beats_flat_mean_on_held_out_days(spark):
    """Forecast from readings up to a cutoff; on the next two weeks its mean
    absolute error is below that of the store's recent flat mean."""
    import datetime as dt
    import os

    from tests.conftest import data_dir
    from tillroll.functions.text import rtrim_blanks

    tables = read_retail(spark, os.path.join(data_dir(), "sf0.01"))
    cut = dt.date(2021, 5, 31)
    fc = footfall.footfall_forecast(tables, as_of=cut)
    valid = tables["traffic"].where(F.col("quantity").between(0, 5000) & F.col("date").isNotNull())
    daily = valid.groupBy(rtrim_blanks("plant").alias("plant"), F.col("date").alias("forecast_date")) \
        .agg(F.sum("quantity").alias("actual"))
    flat = daily.where((F.col("forecast_date") <= F.lit(cut))
                       & (F.col("forecast_date") > F.lit(cut - dt.timedelta(days=56)))) \
        .groupBy("plant").agg(F.avg("actual").alias("flat"))
    scored = fc.join(daily, ["plant", "forecast_date"]).join(flat, "plant")
    r = scored.agg(F.avg(F.abs(F.col("forecast_visitors") - F.col("actual"))).alias("fc"),
                   F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat"),
                   F.count(F.lit(1)).alias("n")).first()
    assert r["n"] > 0 and r["fc"] < r["flat"]
