"""Planning: how much of each product a store will sell, and which stores trade alike.

* ``demand_forecast`` forecasts units per store and product over four weeks.
* ``store_peer_groups`` groups stores by basket value, basket size and coupon use.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.mart import store_lines
from tillroll.plans.report import store_report
from tillroll.session import run_folder
from tillroll.sources.tables import read_retail

HORIZON = 28
#: First day of the four weeks on which forecasts are measured, and of the ones to plan.
MEASURED_FROM = dt.date(2021, 6, 3)
PLANNED_FROM = dt.date(2021, 7, 1)

PEER_GROUPS = 5
PEER_MEASURES = ("avg_bill", "avg_number_goods", "goods_with_discount")
REPORT_START, REPORT_END = dt.date(2021, 1, 1), dt.date(2021, 6, 30)

PREDICTORS = ("own", "recent", "expected")


def daily_units(t: dict[str, DataFrame]) -> DataFrame:
    """Units sold per store, product and day, by the report's joins without coupons."""
    lines = store_lines(t["bills_item"], t["bills_head"], t["stores"])
    return lines.where(F.col("material").isNotNull() & F.col("calday").isNotNull()).groupBy("plant", "material", "calday").agg(
        F.sum(F.col("qty") * F.col("weight")).alias("units"))


def _units(start: dt.date | None, end: dt.date) -> Column:
    """Units from ``start`` (or ever) to the day before ``end``; 0 if nothing adds."""
    inside = F.col("calday") < F.lit(end)
    if start:
        inside = inside & (F.col("calday") >= F.lit(start))
    return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0)).cast("bigint")


def _predictors(sales: DataFrame, until: dt.date) -> DataFrame:
    """Per store and product sold before ``until``, three guesses at the units of four weeks.

    ``own`` is the product's mean in the store, ``recent`` its last four weeks, and
    ``expected`` what the store would sell if it sold products in the chain's proportions.
    ``actual`` holds the units of the four weeks from ``until`` on.
    """
    history = F.col("calday") < F.lit(until)
    pairs = sales.groupBy("plant", "material").agg(
        F.min(F.when(history, F.col("calday"))).alias("first"), _units(None, until).alias("ever"),
        _units(until - dt.timedelta(HORIZON), until).alias("recent"),
        _units(until, until + dt.timedelta(HORIZON)).alias("actual")).where(F.col("first").isNotNull())
    # Summed from the sales, as the pairs would each time have to be formed again.
    past, ever = sales.where(history), F.coalesce(F.sum("units"), F.lit(0))
    stores = past.groupBy("plant").agg(ever.alias("in_store"))
    products = past.groupBy("material").agg(ever.alias("in_chain"))
    chain = past.agg(F.min("calday"), ever).first()
    weeks = HORIZON / max(HORIZON, (until - (chain[0] or until)).days)
    return pairs.join(stores, "plant").join(products, "material").select(
        "plant", "material", "recent", "actual", (F.col("ever") * weeks).alias("own"),
        (F.col("in_store").cast("double") * F.col("in_chain") / float(chain[1] or 1) * weeks).alias("expected"))


def fit_forecast(sales: DataFrame, until: dt.date) -> list[float]:
    """The weights of the predictors that would have forecast the last four weeks before
    ``until`` best, by least squares.  Only sums over all pairs reach the driver."""
    names = (*PREDICTORS, "actual")
    past = _predictors(sales.where(F.col("calday") < F.lit(until)), until - dt.timedelta(HORIZON))
    sums = past.agg(*(F.sum(F.col(a).cast("double") * F.col(b)).alias(f"{a}_{b}") for a in PREDICTORS for b in names)).first()
    values = np.array([x or 0.0 for x in sums]).reshape(len(PREDICTORS), len(names))
    if not values[:, :-1].any():
        return [1.0, 0.0, 0.0]
    return np.linalg.lstsq(values[:, :-1], values[:, -1], rcond=1e-9)[0].tolist()


def forecast_units(sales: DataFrame, first_day: dt.date) -> DataFrame:
    """Forecast for the four weeks from ``first_day``: plant, material, units_last (the four
    weeks before), units_actual (0 where not yet known) and units_forecast.

    ``sales`` has units by plant, material and calday.  The forecast is learned from days
    before ``first_day`` alone, is never negative, and covers every product that a store
    sold by then.
    """
    weights = fit_forecast(sales, first_day)
    guess = sum((F.col(name) * weight for name, weight in zip(PREDICTORS, weights)), F.lit(0.0))
    return _predictors(sales, first_day).select(
        "plant", "material", F.col("recent").alias("units_last"), F.col("actual").alias("units_actual"),
        F.greatest(guess, F.lit(0.0)).alias("units_forecast"))


def _standardised(report: DataFrame) -> DataFrame:
    """The report with ``point``: each measure less its mean, in standard deviations."""
    stats = report.agg(*(f(m).alias(f"{m}_{n}") for m in PEER_MEASURES for n, f in (("mean", F.avg), ("std", F.stddev_pop)))).first()
    count = report.agg(*(F.avg(F.when(F.col(m).isNull(), 0.0).otherwise(1.0)).alias(m) for m in PEER_MEASURES)).first()
    scaled = []
    for m in PEER_MEASURES:
        # NULLs take the mean, which narrows the deviation over all rows.
        mean, std = stats[f"{m}_mean"], (stats[f"{m}_std"] or 0.0) * (count[m] or 0.0) ** 0.5
        scaled.append(F.coalesce((F.col(m) - F.lit(mean)) / F.lit(std), F.lit(0.0)) if std else F.lit(0.0))
    return report.withColumn("point", F.array(*scaled))


def _distance(centre: list[float]) -> Column:
    """Squared distance of ``point`` to a centre."""
    return sum(((F.col("point")[i] - F.lit(x)) ** 2 for i, x in enumerate(centre)), F.lit(0.0))


def _nearest(centres: list[list[float]]) -> Column:
    """(distance, group) of the nearest centre, groups counting from 1."""
    return F.array_min(F.array(*(F.struct(_distance(c).alias("distance"), F.lit(i).alias("group")) for i, c in enumerate(centres, 1))))


def settled_centres(points: DataFrame, groups: int = PEER_GROUPS) -> list[list[float]]:
    """The centres of ``groups`` groups of ``point``, each the mean of the points nearest to it.

    The first centres are points far from each other.  Then centres move to the mean of
    their points until none moves; one that loses its points goes to the point that is
    farthest from its own centre.  Fewer distinct points give as many groups.  Only
    centres and their sums reach the driver.
    """
    first = points.agg(F.min("point")).first()[0]
    if first is None:
        return []

    def farthest(centres: list[list[float]]) -> list[float] | None:
        far = points.agg(F.max(F.struct(_nearest(centres)["distance"].alias("distance"), "point")).alias("far")).first()["far"]
        return far["point"] if far["distance"] > 1e-18 else None

    centres = [first]
    while len(centres) < groups and (far := farthest(centres)) is not None:
        centres.append(far)
    while True:
        sums = points.groupBy(_nearest(centres)["group"].alias("group")).agg(*(F.avg(F.col("point")[i]) for i in range(len(first)))).collect()
        means = {row[0]: list(row[1:]) for row in sums}
        moved = [means.get(i) for i in range(1, len(centres) + 1)]
        if None in moved:
            kept = [m for m in moved if m]
            moved = kept + [far for far in [farthest(kept)] if far]
        elif np.allclose(moved, centres, rtol=0, atol=1e-12):
            return moved
        centres = moved


def store_peer_groups(report: DataFrame, groups: int = PEER_GROUPS) -> DataFrame:
    """Each row of a store report with its ``peer_group``, numbered from 1.

    Stores are compared by average bill, basket size and share of goods with a coupon, each
    standardised; a missing measure counts as the mean.  No store is nearer to another
    group's mean than to its own.  ``report`` is read many times, so pass a stored one.
    """
    points = _standardised(report)
    centres = settled_centres(points, groups)
    group = _nearest(centres)["group"] if centres else F.lit(1)
    return points.select("plant", "plant_txt", *PEER_MEASURES, group.cast("int").alias("peer_group"))


def run_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the forecast for July from all sales, and return the one for June, measured."""
    root = run_folder(spark, "demand_forecast")
    tables = read_retail(spark, source_dir)
    daily_units(tables).write.mode("errorifexists").parquet(f"{root}/sales")
    sales = spark.read.parquet(f"{root}/sales")
    forecast_units(sales, PLANNED_FROM).drop("units_actual").write.mode("errorifexists").parquet(f"{root}/forecast_{PLANNED_FROM:%Y%m%d}")
    return forecast_units(sales, MEASURED_FROM)


def run_store_peer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Peer groups of the stores by their report for January to June."""
    path = f"{run_folder(spark, 'store_peer_groups')}/report"
    store_report(read_retail(spark, source_dir), REPORT_START, REPORT_END).write.mode("errorifexists").parquet(path)
    return store_peer_groups(spark.read.parquet(path))
