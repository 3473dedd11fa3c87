"""Coupons and promotions: quarantine of coupons that cannot apply, product
mismatches, coupon fan-out, per-promotion usage and cost, and the line-level
fact with coupons and promotions attached.

Promotion ids compare after trailing blanks are removed, case-sensitively, so a
lower-case copy of an id is unknown.  Usage and cost follow the mart's joins:
every joined (line, coupon, promotion) row counts.  Lines are reduced to one
row per (receipt, product) with their copy count and gross sum before meeting
the coupon rows, so the join never emits line x coupon pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, parse_run_date
from tillroll.functions.money import gross, whole_hundreds
from tillroll.functions.text import rtrim_blanks
from tillroll.operators.mart import coupon_promo_rows, store_lines
from tillroll.plans.report import DEFAULT_END, DEFAULT_START
from tillroll.sources.tables import bounded_broadcast, deal, read_retail, tasks_for


def unmatched_coupons(t: dict[str, DataFrame]) -> DataFrame:
    """Coupon rows that cannot apply, with the first failing rule as ``reason``:
    ``null_promo``, ``unknown_promo``, ``unknown_bill``, ``product_not_on_bill``."""
    coupons = t["coupons"]
    promo_ids = bounded_broadcast(
        t["promos"].select(rtrim_blanks("coupon_promo").alias("promo_key"))
        .where(F.col("promo_key").isNotNull()).distinct()
        .withColumn("promo_known", F.lit(True)), within=t["promos"])
    items = t["bills_item"].where(F.col("billnum").isNotNull())
    bills = items.select(F.col("billnum").alias("bill")).distinct().withColumn("bill_known", F.lit(True))
    products = (
        items.where(F.col("material").isNotNull())
        .select(F.col("billnum").alias("bill"), "material").distinct()
        .withColumn("product_known", F.lit(True))
    )
    tagged = (
        coupons.withColumn("promo_key", rtrim_blanks("coupon_promo"))
        .join(promo_ids, "promo_key", "left")
        .join(bills, "bill", "left")
        .join(products, ["bill", "material"], "left")
    )
    reason = (
        F.when(F.col("coupon_promo").isNull(), F.lit("null_promo"))
        .when(F.col("promo_known").isNull(), F.lit("unknown_promo"))
        .when(F.col("bill_known").isNull(), F.lit("unknown_bill"))
        .when(F.col("product_known").isNull(), F.lit("product_not_on_bill"))
    )
    return (
        tagged.select(*coupons.columns, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def promo_material_mismatch(t: dict[str, DataFrame]) -> DataFrame:
    """Per promotion id: coupons scanned against a product none of the id's
    promotion rows is for, while the id does have a product."""
    promos = (
        t["promos"].select(rtrim_blanks("coupon_promo").alias("promo_key"), "material")
        .where(F.col("promo_key").isNotNull() & F.col("material").isNotNull())
    )
    has_product = promos.select("promo_key").distinct()
    same = promos.distinct().withColumn("same_product", F.lit(True))
    coupons = (
        t["coupons"].withColumn("promo_key", rtrim_blanks("coupon_promo"))
        .where(F.col("promo_key").isNotNull() & F.col("material").isNotNull())
    )
    mismatched = (
        coupons.join(bounded_broadcast(has_product, within=t["promos"]), "promo_key", "left_semi")
        .join(bounded_broadcast(same, within=t["promos"]), ["promo_key", "material"], "left")
        .where(F.col("same_product").isNull())
    )
    return mismatched.groupBy(F.col("promo_key").alias("coupon_promo")).agg(
        F.count(F.lit(1)).alias("coupons"),
        F.count_distinct("coupon_num").alias("coupon_nums"),
        F.count_distinct("material").alias("materials"),
    )


def coupon_fanout(t: dict[str, DataFrame]) -> DataFrame:
    """(receipt, product) pairs where the line x coupon join yields more than one
    row, with the gross value the extra rows add."""
    lines = (
        t["bills_item"].where(F.col("billnum").isNotNull() & F.col("material").isNotNull())
        .groupBy("billnum", "material")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum(gross()).alias("line_gross"))
    )
    coupons = (
        t["coupons"].where(F.col("bill").isNotNull() & F.col("material").isNotNull())
        .groupBy(F.col("bill").alias("billnum"), "material")
        .agg(F.count(F.lit(1)).alias("coupons"))
    )
    pairs = lines.join(coupons, ["billnum", "material"])
    joined_rows = F.col("lines") * F.col("coupons")
    return pairs.where(joined_rows > 1).select(
        "billnum", "material", "lines", "coupons", joined_rows.alias("joined_rows"),
        (F.col("line_gross") * (F.col("coupons") - 1)).cast("decimal(38,2)").alias("extra_gross"),
    )


def _line_groups(t: dict[str, DataFrame], start=None, end=None, by_day: bool = False) -> DataFrame:
    """Store lines reduced to (billnum, material[, plant, calday]) with the number
    of joined rows they stand for and their weighted gross."""
    lines = store_lines(t["bills_item"], t["bills_head"], t["stores"], start, end)
    keys = ["billnum", "material"] + (["plant", "calday"] if by_day else [])
    if by_day:
        lines = lines.where(F.col("calday").isNotNull())
    return (
        lines.where(F.col("material").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("weight").alias("rows"),
             F.sum(F.col("gross") * F.col("weight")).alias("gross_sum"))
    )


def _matched_coupon_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Coupon rows with each promotion row of their id, dealt by receipt as the lines are."""
    return (
        coupon_promo_rows(deal(t["coupons"], tasks_for(t["bills_item"]), "bill"), t["promos"])
        .where(F.col("promo_hit"))
        .withColumnRenamed("bill", "billnum")
    )


def _mart_discount(amount_rows: str, gross_sum: str) -> F.Column:
    """The mart's discount summed over a group of joined rows of one promotion row."""
    return F.when(F.col("promo_type") == 1, (F.col("discount") * F.col(amount_rows)).cast("decimal(38,4)")) \
        .otherwise(whole_hundreds(F.col("discount")) * F.col(gross_sum))


def promo_usage(t: dict[str, DataFrame], start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per promotion id: coupons, receipts and joined rows in [start, end], with
    their gross value and the discount the mart grants."""
    start, end = parse_run_date(start), parse_run_date(end)
    groups = _line_groups(t, start, end)
    joined = _matched_coupon_rows(t).join(groups, ["billnum", "material"])
    return joined.groupBy(F.col("promo_key").alias("coupon_promo")).agg(
        F.count_distinct("coupon_num").alias("coupons"),
        F.count_distinct("billnum").alias("receipts"),
        F.sum("rows").cast("bigint").alias("joined_rows"),
        F.sum("gross_sum").cast("decimal(38,2)").alias("gross"),
        F.sum(_mart_discount("rows", "gross_sum")).cast("decimal(38,4)").alias("discount"),
    )


def promo_daily_discount(t: dict[str, DataFrame]) -> DataFrame:
    """Discount granted per store and line day under the mart's rules."""
    groups = _line_groups(t, by_day=True)
    joined = _matched_coupon_rows(t).join(groups, ["billnum", "material"])
    return joined.groupBy("plant", "calday").agg(
        F.sum(_mart_discount("rows", "gross_sum")).cast("decimal(38,4)").alias("discount"),
        F.count_distinct("coupon_num").alias("coupons"),
    )


def promo_type_summary(t: dict[str, DataFrame]) -> DataFrame:
    """Promotions and coupon use per promotion type, with the type's text."""
    promos = t["promos"].withColumn("promo_key", rtrim_blanks("coupon_promo"))
    per_type = promos.groupBy("promo_type").agg(
        F.count(F.lit(1)).alias("promos"),
        F.avg("discount").alias("avg_discount"),
    )
    coupons = t["coupons"].select(rtrim_blanks("coupon_promo").alias("promo_key"), "coupon_num")
    used = (
        coupons.where(F.col("promo_key").isNotNull())
        .join(bounded_broadcast(promos.select("promo_key", "promo_type")
                                .where(F.col("promo_key").isNotNull()), within=t["promos"]), "promo_key")
        .groupBy("promo_type").agg(F.count(F.lit(1)).alias("coupons"),
                                   F.count_distinct("coupon_num").alias("coupon_nums"))
    )
    texts = (
        t["promo_types"].where(F.col("promo_type").isNotNull())
        .groupBy("promo_type").agg(F.min(rtrim_blanks("promo_txt")).alias("promo_txt"))
    )
    # NULL types form their own group, so these joins use null-safe equality.
    out = (
        per_type.alias("p")
        .join(used.alias("u"), F.col("p.promo_type").eqNullSafe(F.col("u.promo_type")), "left")
        .select("p.promo_type", "p.promos", "p.avg_discount", "u.coupons", "u.coupon_nums")
        .join(texts, "promo_type", "left")
    )
    return out.select(
        "promo_type", "promo_txt", "promos",
        F.coalesce(F.col("coupons"), F.lit(0)).cast("bigint").alias("coupons"),
        F.coalesce(F.col("coupon_nums"), F.lit(0)).cast("bigint").alias("coupon_nums"),
        "avg_discount",
    )


def receipt_lines_enriched(t: dict[str, DataFrame]) -> DataFrame:
    """The line-level fact as the mart joins it: each line with its receipt,
    store, coupons and promotion, repeats multiplying, text trimmed.

    The row multiplication is the content of this table, so it is produced as
    is; receipts meet the (size-checked) store list first, at receipt grain.
    """
    stores = bounded_broadcast(t["stores"].select(
        rtrim_blanks("plant").alias("plant"), rtrim_blanks("plant_txt").alias("plant_txt"))
        .where(F.col("plant").isNotNull()), within=t["stores"])
    heads = t["bills_head"].select("billnum", rtrim_blanks("plant").alias("plant"),
                                   F.col("calday").alias("head_day"))
    receipts = heads.join(stores, "plant")
    items = t["bills_item"].select(
        "billnum", "billitem", "material", "qty", gross().alias("gross"),
        F.col("calday").alias("line_day"))
    lines = receipts.join(items, "billnum")
    coupons = t["coupons"].select(
        F.col("bill").alias("billnum"), "material", rtrim_blanks("coupon_num").alias("coupon_num"),
        rtrim_blanks("coupon_promo").alias("coupon_promo"))
    promos = bounded_broadcast(t["promos"].select(
        rtrim_blanks("coupon_promo").alias("coupon_promo"), "promo_type", "discount")
        .where(F.col("coupon_promo").isNotNull()), within=t["promos"])
    # Most lines have no coupon, so promotions join the coupons, not the lines.
    full = lines.join(coupons.join(promos, "coupon_promo", "left"), ["billnum", "material"], "left")
    return full.select(
        "plant", "plant_txt", "billnum", "head_day", "billitem", "material", "qty",
        F.col("gross").cast("decimal(18,2)").alias("gross"), "line_day", "coupon_num",
        "coupon_promo", "promo_type", "discount",
    )


def line_month(df: DataFrame) -> F.Column:
    """The partition column of the enriched lines: the first day of the line's month."""
    return month_start(F.col("line_day"))


def _runner(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(read_retail(spark, source_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__doc__.splitlines()[0]}  Reads the tables under ``source_dir``."
    return run


run_promo_material_mismatch = _runner(promo_material_mismatch)
run_coupon_fanout = _runner(coupon_fanout)
run_promo_usage = _runner(promo_usage)
run_promo_daily_discount = _runner(promo_daily_discount)
run_promo_type_summary = _runner(promo_type_summary)


# Reference SQL (DuckDB).
UNMATCHED_COUPONS_SQL = """
SELECT * FROM (
  SELECT c.*, CASE
    WHEN c.coupon_promo IS NULL THEN 'null_promo'
    WHEN NOT EXISTS (SELECT 1 FROM promos p WHERE rtrim(p.coupon_promo) = rtrim(c.coupon_promo))
      THEN 'unknown_promo'
    WHEN NOT EXISTS (SELECT 1 FROM bills_item b WHERE b.billnum = c.bill) THEN 'unknown_bill'
    WHEN NOT EXISTS (SELECT 1 FROM bills_item b WHERE b.billnum = c.bill AND b.material = c.material)
      THEN 'product_not_on_bill' END AS reason
  FROM coupons c) WHERE reason IS NOT NULL
"""

PROMO_MATERIAL_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT rtrim(coupon_promo) AS k, material FROM promos
           WHERE coupon_promo IS NOT NULL AND material IS NOT NULL),
c AS (SELECT *, rtrim(coupon_promo) AS k FROM coupons WHERE coupon_promo IS NOT NULL AND material IS NOT NULL)
SELECT c.k AS coupon_promo, count(*) AS coupons, count(DISTINCT c.coupon_num) AS coupon_nums,
       count(DISTINCT c.material) AS materials
FROM c WHERE c.k IN (SELECT k FROM p)
  AND NOT EXISTS (SELECT 1 FROM p WHERE p.k = c.k AND p.material = c.material)
GROUP BY c.k
"""

COUPON_FANOUT_SQL = """
WITH l AS (SELECT billnum, material, count(*) AS lines, sum(netval + tax) AS g FROM bills_item
           WHERE billnum IS NOT NULL AND material IS NOT NULL GROUP BY 1, 2),
c AS (SELECT bill, material, count(*) AS coupons FROM coupons GROUP BY 1, 2)
SELECT l.billnum, l.material, l.lines, c.coupons, l.lines * c.coupons AS joined_rows,
       CAST(l.g * c.coupons - l.g AS DECIMAL(38,2)) AS extra_gross
FROM l JOIN c ON c.bill = l.billnum AND c.material = l.material
WHERE l.lines * c.coupons > 1
"""


PROMO_TYPE_SUMMARY_SQL = """
WITH t AS (SELECT promo_type, min(rtrim(promo_txt)) AS promo_txt FROM promo_types
           WHERE promo_type IS NOT NULL GROUP BY 1),
p AS (SELECT promo_type, count(*) AS promos, avg(discount) AS avg_discount FROM promos GROUP BY 1),
u AS (SELECT p.promo_type, count(*) AS coupons, count(DISTINCT c.coupon_num) AS coupon_nums
      FROM coupons c JOIN promos p ON rtrim(c.coupon_promo) = rtrim(p.coupon_promo) GROUP BY 1)
SELECT p.promo_type, t.promo_txt, p.promos, coalesce(u.coupons, 0) AS coupons,
       coalesce(u.coupon_nums, 0) AS coupon_nums, p.avg_discount
FROM p LEFT JOIN u ON u.promo_type IS NOT DISTINCT FROM p.promo_type
LEFT JOIN t ON t.promo_type = p.promo_type
"""
