"""The coupon ledger: each coupon once, with its day, its store and what it earned.

The coupon feed repeats rows, writes days in several forms and leaves stores and days out.
The ledger settles promotions, so it takes what is missing from the coupon's receipt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day_text
from tillroll.functions.money import gross
from tillroll.functions.text import rtrim_blanks
from tillroll.sources.tables import bounded_broadcast, read_retail

LEDGER_KEY = ("plant", "day", "coupon_num", "coupon_promo", "material", "bill")


def _promo_id() -> F.Column:
    return F.upper(rtrim_blanks("coupon_promo")).alias("coupon_promo")


def clean_coupons(coupons: DataFrame, bills_head: DataFrame) -> DataFrame:
    """Distinct coupons with trimmed text and real days.

    A store or day that is missing comes from the coupon's receipt, the smallest if it has
    several, and stays NULL without one.
    """
    rows = coupons.select(rtrim_blanks("plant").alias("plant"), parse_day_text(F.col("day")).alias("day"),
                          rtrim_blanks("coupon_num").alias("coupon_num"), _promo_id(), "material", "bill").distinct()
    receipts = bills_head.groupBy(F.col("billnum").alias("bill")).agg(
        F.min(rtrim_blanks("plant")).alias("receipt_plant"), F.min("calday").alias("receipt_day"))
    return rows.join(receipts, "bill", "left").select(
        F.coalesce("plant", "receipt_plant").alias("plant"), F.coalesce("day", "receipt_day").alias("day"),
        "coupon_num", "coupon_promo", "material", "bill").distinct()


def coupon_ledger(t: dict[str, DataFrame]) -> DataFrame:
    """Each coupon with the value of the line that it was used on and the discount it earned.

    The line is the first of that product on the receipt.  Of several promotions with the
    coupon's id the one that gives most counts: fixed amounts for type 1, an exact percentage
    of the line otherwise.  Without a line or a known promotion there is no discount.
    """
    coupons = clean_coupons(t["coupons"], t["bills_head"])
    line = F.struct(F.col("billitem").isNull().alias("unnumbered"), "billitem", "gross")
    used = t["coupons"].select(F.col("bill").alias("billnum"), "material").distinct()
    lines = (t["bills_item"].select("billnum", "material", "billitem", gross().alias("gross"))
             .where(F.col("gross").isNotNull()).join(used, ["billnum", "material"], "left_semi")
             .groupBy(F.col("billnum").alias("bill"), "material").agg(F.min(line)["gross"].alias("line_gross")))
    # What the promotions of one id can give at most, so that they never multiply coupons.
    # A line below 0 gets most from the smallest percentage.
    fixed = F.coalesce(F.col("promo_type") == 1, F.lit(False))
    rate = F.col("discount").cast("decimal(10,0)") * F.lit("0.01").cast("decimal(3,2)")
    promos = t["promos"].select(_promo_id(), "promo_type", "discount").where(F.col("coupon_promo").isNotNull())
    terms = bounded_broadcast(promos.groupBy("coupon_promo").agg(
        F.max(F.when(fixed, F.col("discount"))).alias("amount"),
        F.max(F.when(~fixed, rate)).alias("highest"), F.min(F.when(~fixed, rate)).alias("lowest")), within=t["promos"])
    value = F.col("line_gross")
    earned = F.greatest(*(c.cast("decimal(38,4)") for c in (F.col("amount"), F.col("highest") * value, F.col("lowest") * value)))
    return coupons.join(lines, ["bill", "material"], "left").join(terms, "coupon_promo", "left").select(
        *LEDGER_KEY, value.cast("decimal(18,2)").alias("line_gross"), F.when(value.isNotNull(), earned).alias("discount"))


def run_coupon_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ledger of all coupons.  Reads ``source_dir``."""
    return coupon_ledger(read_retail(spark, source_dir))


# Reference SQL (DuckDB).
COUPON_LEDGER_SQL = """
WITH c AS (
  SELECT rtrim(plant) AS plant, rtrim(coupon_num) AS coupon_num, upper(rtrim(coupon_promo)) AS coupon_promo, material, bill,
         coalesce(try_strptime(rtrim(day), '%Y%m%d'), try_strptime(rtrim(day), '%Y-%m-%d'), try_strptime(rtrim(day), '%d.%m.%Y'))::DATE AS day
  FROM coupons),
h AS (SELECT billnum, min(rtrim(plant)) AS plant, min(calday) AS day FROM bills_head GROUP BY billnum),
k AS (SELECT DISTINCT coalesce(c.plant, h.plant) AS plant, coalesce(c.day, h.day) AS day, coupon_num, coupon_promo, material, bill
      FROM c LEFT JOIN h ON h.billnum = c.bill),
i AS (SELECT billnum, material, netval + tax AS line_gross FROM bills_item WHERE netval + tax IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY billnum, material ORDER BY billitem NULLS LAST, netval + tax) = 1)
SELECT k.plant, k.day, k.coupon_num, k.coupon_promo, k.material, k.bill, i.line_gross,
       max(CASE WHEN i.line_gross IS NULL THEN NULL WHEN p.promo_type = 1 THEN p.discount
                ELSE p.discount * 0.01 * i.line_gross END)::DECIMAL(38,4) AS discount
FROM k LEFT JOIN i ON i.billnum = k.bill AND i.material = k.material
LEFT JOIN promos p ON upper(rtrim(p.coupon_promo)) = k.coupon_promo
GROUP BY ALL
"""
