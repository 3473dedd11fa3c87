"""Forecasts measured on known sales, settled peer groups, and completed footfall."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, sample_dirs
from tillroll import schemas
from tillroll.plans import footfall, planning
from tillroll.sources.tables import read_retail


@pytest.mark.parametrize("source", sample_dirs())
def test_forecast_beats_the_last_four_weeks(spark, source):
    sales = planning.daily_units(read_retail(spark, source)).persist()
    got = planning.forecast_units(sales, planning.MEASURED_FROM).toPandas()
    forecast = ((got.units_forecast - got.units_actual) ** 2).sum()
    assert forecast <= 0.7 * ((got.units_last - got.units_actual) ** 2).sum()
    assert (got.units_forecast >= 0).all() and np.isfinite(got.units_forecast).all()
    # What is sold later changes nothing.
    known = planning.forecast_units(sales.where(F.col("calday") < F.lit(planning.MEASURED_FROM)), planning.MEASURED_FROM).toPandas()
    both = got.merge(known, on=["plant", "material"], suffixes=("", "_known"))
    assert len(both) == len(got) == len(known)
    assert both.units_forecast.tolist() == pytest.approx(both.units_forecast_known.tolist())


def test_forecast_without_history(spark):
    sales = spark.createDataFrame([("A", 1, dt.date(2021, 6, 2), 5), ("A", 2, dt.date(2021, 6, 3), 5)],
                                  "plant string, material long, calday date, units long")
    (row,) = planning.forecast_units(sales, planning.MEASURED_FROM).collect()
    assert (row["material"], row["units_last"], row["units_actual"]) == (1, 5, 0) and math.isfinite(row["units_forecast"])
    assert planning.forecast_units(sales.limit(0), planning.MEASURED_FROM).count() == 0


def check_settled(frame, groups):
    points = frame[list(planning.PEER_MEASURES)].astype(float)
    points = points.fillna(points.mean()).fillna(0)
    spread = points.std(ddof=0).replace(0, np.inf)
    points = ((points - points.mean()) / spread).to_numpy()
    own = frame.peer_group.to_numpy()
    assert set(own) == set(range(1, groups + 1))
    means = np.array([points[own == g].mean(0) for g in range(1, groups + 1)])
    distance = np.linalg.norm(points[:, None] - means, axis=2)
    assert (distance[np.arange(len(own)), own - 1] <= distance.min(1) * (1 + 1e-6) + 1e-12).all()


def test_peer_groups_of_sample(spark):
    frame = planning.run_store_peer_groups(spark, sample_dirs()[0]).toPandas()
    check_settled(frame, 5)


@pytest.mark.parametrize("distinct", [1, 3, 40])
def test_peer_groups(spark, distinct):
    """Repeated stores, a measure that never varies, and missing measures."""
    rng = random.Random(distinct)
    kinds = [(rng.random() * 100, rng.choice([1.0, 2.0, None]) if distinct > 3 else 1.0, None) for _ in range(distinct)]
    rows = [(f"S{i}", None, *kinds[i % distinct]) for i in range(max(distinct, 12))]
    report = spark.createDataFrame(rows, "plant string, plant_txt string, avg_bill double, avg_number_goods double, goods_with_discount double")
    check_settled(planning.store_peer_groups(report).toPandas(), min(5, distinct))
    assert planning.store_peer_groups(report.limit(0)).count() == 0


@pytest.mark.parametrize("source", sample_dirs())
def test_footfall_completed(spark, source):
    assert_same_rows(footfall.run_footfall_completed(spark, source), duck(source).sql(footfall.FOOTFALL_COMPLETED_SQL).df())


def test_footfall_completed_by_hand(spark):
    day = dt.date(2021, 1, 1)
    rows = [(None, day, "100000", "c1", 10), (None, day, "100000", "c1 ", 12), (None, day, "103000", "c1", 5), (None, day, "070000", "c1", 99),
            (None, day + dt.timedelta(2), "100000", "c1", 3), (None, day + dt.timedelta(9), "110000", "c1", 9999), ("A", day, None, "c1", 4)]
    got = footfall.footfall_completed({"traffic": spark.createDataFrame(rows + rows[:1], schemas.TRAFFIC)}).collect()
    assert len(got) == 3 * 15 and {r["plant"] for r in got} == {None}
    assert [(r["visitors"], r["filled"]) for r in sorted(got, key=lambda r: r["date"]) if r["hour"] == 10] == [(17, False), (10, True), (3, False)]
    assert {(r["visitors"], r["filled"]) for r in got if r["hour"] == 11} == {(None, True)}
