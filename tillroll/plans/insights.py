"""Further views on the mart: what repeated loads cost, and how much of a store's
sales carry a promotion.

* ``store_report_restated`` computes the store report twice, over the facts as
  loaded and over the facts with exact repeats removed, and sets the two side by
  side per store.
* ``promo_revenue_share`` splits each store's monthly revenue and units into
  lines that carry a coupon of a known promotion and the rest.
* ``promo_uplift`` compares promoted products sold with and without their coupon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import safe_ratio
from tillroll.functions.text import rtrim_blanks
from tillroll.operators.mart import store_lines
from tillroll.plans.report import DEFAULT_END, DEFAULT_START, store_report
from tillroll.sources.tables import bounded_broadcast, deal, read_retail, tasks_for

FACTS = ("bills_head", "bills_item", "coupons", "traffic")


def store_report_restated(t: dict[str, DataFrame], start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Revenue, receipts and footfall per store as loaded and after removing
    exact repeated fact rows, with the revenue the repeats add."""
    clean = dict(t)
    for name in FACTS:
        clean[name] = t[name].dropDuplicates()
    loaded = store_report(t, start, end).select(
        "plant", "plant_txt", F.col("revenue").alias("revenue_loaded"),
        F.col("bills_num").alias("bills_loaded"), F.col("traffic").alias("traffic_loaded"))
    restated = store_report(clean, start, end).select(
        "plant", "plant_txt", F.col("revenue").alias("revenue_restated"),
        F.col("bills_num").alias("bills_restated"), F.col("traffic").alias("traffic_restated"))
    both = loaded.alias("l").join(
        restated.alias("r"),
        F.col("l.plant").eqNullSafe(F.col("r.plant")) & F.col("l.plant_txt").eqNullSafe(F.col("r.plant_txt")),
        "full")
    return both.select(
        F.coalesce(F.col("l.plant"), F.col("r.plant")).alias("plant"),
        F.coalesce(F.col("l.plant_txt"), F.col("r.plant_txt")).alias("plant_txt"),
        "revenue_loaded", "revenue_restated",
        (F.coalesce(F.col("revenue_loaded"), F.lit(0)) - F.coalesce(F.col("revenue_restated"), F.lit(0)))
        .cast("decimal(38,2)").alias("revenue_from_repeats"),
        "bills_loaded", "bills_restated", "traffic_loaded", "traffic_restated",
    )


def promoted_products(coupons: DataFrame, promos: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct (billnum, material) with a coupon of a known promotion, marked ``promoted``;
    dealt by receipt over ``tasks`` if given."""
    promo_ids = bounded_broadcast(
        promos.select(rtrim_blanks("coupon_promo").alias("promo_key"))
        .where(F.col("promo_key").isNotNull()).distinct(), within=promos)
    products = (
        coupons.where(F.col("bill").isNotNull() & F.col("material").isNotNull())
        .withColumn("promo_key", rtrim_blanks("coupon_promo"))
        .join(promo_ids, "promo_key", "left_semi")
        .select(F.col("bill").alias("billnum"), "material")
    )
    return deal(products, tasks, "billnum").distinct().withColumn("promoted", F.lit(True))


def promo_revenue_share(t: dict[str, DataFrame]) -> DataFrame:
    """Per store and month of the line: revenue and units on lines whose
    (receipt, product) carries a coupon of a known promotion, the rest, and the
    promoted share of revenue.

    The coupon side is reduced to distinct (receipt, product) keys before it
    meets the lines, so a line is flagged once however many coupons it has.  Lines of a
    large table are shuffled once, by receipt, for both joins.
    """
    promoted = promoted_products(t["coupons"], t["promos"], tasks_for(t["bills_item"]))
    lines = store_lines(t["bills_item"], t["bills_head"], t["stores"]).where(F.col("calday").isNotNull())
    flagged = lines.join(promoted, ["billnum", "material"], "left")
    on_promo = F.coalesce(F.col("promoted"), F.lit(False))
    value = F.col("gross") * F.col("weight")
    units = F.col("qty") * F.col("weight")
    per = flagged.groupBy("plant", month_start(F.col("calday")).alias("month_start")).agg(
        F.sum(F.when(on_promo, value)).cast("decimal(38,2)").alias("promo_revenue"),
        F.sum(F.when(~on_promo, value)).cast("decimal(38,2)").alias("other_revenue"),
        F.sum(F.when(on_promo, units)).cast("bigint").alias("promo_units"),
        F.sum(F.when(~on_promo, units)).cast("bigint").alias("other_units"),
    )
    total = F.coalesce(F.col("promo_revenue"), F.lit(0)) + F.coalesce(F.col("other_revenue"), F.lit(0))
    return per.select(
        "plant", "month_start", "promo_revenue", "other_revenue", "promo_units", "other_units",
        F.try_divide(F.coalesce(F.col("promo_revenue"), F.lit(0)).cast("double"), total.cast("double"))
        .alias("promo_share"),
    )


def promo_uplift(t: dict[str, DataFrame]) -> DataFrame:
    """Per store and month: how products that promotions name sell with their coupon and
    without it.

    A basket is one such product on one receipt.  ``units_ratio`` is the units per basket
    with a coupon over those without; NULL where one kind is missing or sold nothing.
    """
    named = bounded_broadcast(t["promos"].select("material").where(F.col("material").isNotNull()).distinct(),
                              within=t["promos"])
    items = t["bills_item"].where(F.col("calday").isNotNull()).join(named, "material", "left_semi")
    baskets = store_lines(items, t["bills_head"], t["stores"], within=t["bills_item"]).groupBy(
        "billnum", "material", "plant", month_start(F.col("calday")).alias("month_start")).agg(
        F.sum(F.col("qty") * F.col("weight")).alias("units"), F.sum(F.col("gross") * F.col("weight")).alias("revenue"))
    flagged = baskets.join(promoted_products(t["coupons"], t["promos"], tasks_for(t["bills_item"])), ["billnum", "material"], "left")
    sums = []
    for kind, chosen in (("with", F.col("promoted").isNotNull()), ("without", F.col("promoted").isNull())):
        sums += [F.count_if(chosen).alias(f"baskets_{kind}"),
                 F.coalesce(F.sum(F.when(chosen, F.col("units"))), F.lit(0)).cast("bigint").alias(f"units_{kind}"),
                 F.coalesce(F.sum(F.when(chosen, F.col("revenue"))), F.lit(0)).cast("decimal(38,2)").alias(f"revenue_{kind}")]
    return flagged.groupBy("plant", "month_start").agg(*sums).withColumn("units_ratio", safe_ratio(
        safe_ratio(F.col("units_with"), F.col("baskets_with")), safe_ratio(F.col("units_without"), F.col("baskets_without"))))


def run_store_report_restated(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default window's report as loaded and restated.  Reads ``source_dir``."""
    return store_report_restated(read_retail(spark, source_dir))


def run_promo_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted share of revenue per store and month.  Reads ``source_dir``."""
    return promo_revenue_share(read_retail(spark, source_dir))


def run_promo_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of promoted products with and without coupon.  Reads ``source_dir``."""
    return promo_uplift(read_retail(spark, source_dir))


# Reference SQL (DuckDB).
PROMO_UPLIFT_SQL = """
WITH l AS (
  SELECT rtrim(h.plant) AS plant, date_trunc('month', i.calday)::DATE AS month_start, i.billnum, i.material, i.qty,
         i.netval + i.tax AS gross, EXISTS (
           SELECT 1 FROM coupons c WHERE c.bill = i.billnum AND c.material = i.material
           AND rtrim(c.coupon_promo) IN (SELECT rtrim(coupon_promo) FROM promos WHERE coupon_promo IS NOT NULL)) AS used
  FROM bills_item i JOIN bills_head h USING (billnum) JOIN stores s ON rtrim(s.plant) = rtrim(h.plant)
  WHERE i.calday IS NOT NULL AND i.material IN (SELECT material FROM promos WHERE material IS NOT NULL)),
g AS (SELECT plant, month_start,
        count(DISTINCT (billnum, material)) FILTER (used) AS baskets_with,
        coalesce(sum(qty) FILTER (used), 0)::BIGINT AS units_with,
        coalesce(sum(gross) FILTER (used), 0)::DECIMAL(38,2) AS revenue_with,
        count(DISTINCT (billnum, material)) FILTER (NOT used) AS baskets_without,
        coalesce(sum(qty) FILTER (NOT used), 0)::BIGINT AS units_without,
        coalesce(sum(gross) FILTER (NOT used), 0)::DECIMAL(38,2) AS revenue_without
      FROM l GROUP BY ALL)
SELECT *, (units_with / nullif(baskets_with, 0)) / nullif(units_without / nullif(baskets_without, 0), 0) AS units_ratio FROM g
"""

PROMO_REVENUE_SHARE_SQL = """
WITH promoted AS (
  SELECT DISTINCT c.bill AS billnum, c.material FROM coupons c
  WHERE c.bill IS NOT NULL AND c.material IS NOT NULL
    AND rtrim(c.coupon_promo) IN (SELECT rtrim(coupon_promo) FROM promos WHERE coupon_promo IS NOT NULL)),
lines AS (
  SELECT rtrim(s.plant) AS plant, bi.billnum, bi.material, bi.qty, bi.netval + bi.tax AS gross, bi.calday
  FROM stores s JOIN bills_head h ON rtrim(s.plant) = rtrim(h.plant)
  JOIN bills_item bi ON bi.billnum = h.billnum WHERE bi.calday IS NOT NULL),
f AS (SELECT l.*, p.billnum IS NOT NULL AS on_promo FROM lines l
      LEFT JOIN promoted p ON p.billnum = l.billnum AND p.material = l.material),
g AS (SELECT plant, date_trunc('month', calday)::DATE AS month_start,
             CAST(sum(gross) FILTER (WHERE on_promo) AS DECIMAL(38,2)) AS promo_revenue,
             CAST(sum(gross) FILTER (WHERE NOT on_promo) AS DECIMAL(38,2)) AS other_revenue,
             CAST(sum(qty) FILTER (WHERE on_promo) AS BIGINT) AS promo_units,
             CAST(sum(qty) FILTER (WHERE NOT on_promo) AS BIGINT) AS other_units
      FROM f GROUP BY 1, 2)
SELECT *, coalesce(promo_revenue, 0)::DOUBLE
          / NULLIF(coalesce(promo_revenue, 0) + coalesce(other_revenue, 0), 0)::DOUBLE AS promo_share
FROM g
"""
