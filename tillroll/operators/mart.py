"""The joins behind the store report, without row fan-out.

The mart's join of stores, receipts, lines, coupons and promotions multiplies
rows: two coupons on a line count the line twice, a receipt header loaded twice
doubles its lines.  Materialising that product would emit every pair inside a
(receipt, product) group.  Instead each side is reduced to its distinct join key
with a copy count and the sums of what its rows contribute, and every join is
many-to-one.  Multiplying by the copy counts reproduces the product's sums exactly.

Grain of each frame:

* ``store_names``  one row per trimmed (plant, plant_txt), with ``store_copies``.
* ``receipt_plants`` one row per (billnum, trimmed plant), with ``head_copies``.
* ``coupon_terms`` one row per (bill, material), with the joined coupon x promo row
  count and the discount sums of those rows.
* ``coupon_lines`` one row per in-range line, with the rows and discount its
  coupons add.
* ``receipt_measures`` one row per receipt; ``receipts_at_plants`` one per
  receipt and store code, times header copies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import gross, whole_hundreds
from tillroll.functions.text import rtrim_blanks
from tillroll.sources.tables import bounded_broadcast, deal, tasks_for


def store_names(stores: DataFrame) -> DataFrame:
    """Trimmed store codes and names with the number of identical store rows."""
    return (
        stores.select(rtrim_blanks("plant").alias("plant"),
                      rtrim_blanks("plant_txt").alias("plant_txt"))
        .where(F.col("plant").isNotNull())
        .groupBy("plant", "plant_txt")
        .agg(F.count(F.lit(1)).alias("store_copies"))
    )


def receipt_plants(bills_head: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per receipt and trimmed store code, counting repeated headers; dealt by
    receipt over ``tasks`` if given."""
    heads = (bills_head.select("billnum", rtrim_blanks("plant").alias("plant"))
             .where(F.col("billnum").isNotNull() & F.col("plant").isNotNull()))
    return (
        deal(heads, tasks, "billnum")
        .groupBy("billnum", "plant")
        .agg(F.count(F.lit(1)).alias("head_copies"))
    )


def lines_in_range(bills_item: DataFrame, start: dt.date | None,
                   end: dt.date | None) -> DataFrame:
    """Receipt lines whose own date lies in [start, end], or every dated line when
    no range is given; the date filter reaches the Parquet scan."""
    if start is None:
        dated = bills_item.where(F.col("calday").isNotNull())
    else:
        dated = bills_item.where((F.col("calday") >= F.lit(start)) & (F.col("calday") <= F.lit(end)))
    return (
        dated.where(F.col("billnum").isNotNull())
        .select("billnum", "billitem", "material", "qty", "calday",
                gross().alias("gross"))
    )


def promo_rows(promos: DataFrame) -> DataFrame:
    """Promotions keyed by trimmed id, with a marker that a row matched."""
    return promos.select(
        rtrim_blanks("coupon_promo").alias("promo_key"),
        "promo_type",
        "discount",
        F.lit(True).alias("promo_hit"),
    ).where(F.col("promo_key").isNotNull())


def coupon_promo_rows(coupons: DataFrame, promos: DataFrame) -> DataFrame:
    """Each coupon row with each promotion row of its id, or one row without."""
    cp = coupons.select(
        "bill", "material", "coupon_num",
        rtrim_blanks("coupon_promo").alias("promo_key"),
    ).where(F.col("bill").isNotNull() & F.col("material").isNotNull())
    return cp.join(bounded_broadcast(promo_rows(promos), within=promos), "promo_key", "left")


def percent_factor(discount: Column, exact: bool = False) -> Column:
    """What a percentage promotion multiplies the gross value by: ``discount div
    100`` by the mart's rule, or ``discount x 0.01`` when ``exact``."""
    if exact:
        return discount.cast("decimal(10,0)") * F.lit(0.01).cast("decimal(3,2)")
    return whole_hundreds(discount)


def coupon_terms(coupons: DataFrame, promos: DataFrame, exact_percent: bool = False) -> DataFrame:
    """Per (bill, material): how many coupon x promotion rows join a line, and
    what they add to the discount.

    ``amount`` sums fixed amounts (type 1); ``factor`` sums the percentage
    factors of every other matched promotion (``discount div 100``, or the exact
    ``discount x 0.01``), to be multiplied by the line's gross value.  The
    ``*_terms`` counts say whether any non-NULL term exists, because a sum of
    only NULL terms is NULL.
    """
    rows = coupon_promo_rows(coupons, promos)
    is_amount = F.col("promo_type") == 1
    is_percent = F.col("promo_hit") & (F.col("promo_type").isNull() | (F.col("promo_type") != 1))
    return rows.groupBy("bill", "material").agg(
        F.count(F.lit(1)).alias("coupon_rows"),
        F.sum(F.when(is_amount, F.col("discount"))).alias("amount"),
        F.count(F.when(is_amount, F.col("discount"))).alias("amount_terms"),
        F.sum(F.when(is_percent, percent_factor(F.col("discount"), exact_percent))).alias("factor"),
        F.count(F.when(is_percent, F.col("discount"))).alias("percent_terms"),
    )


def plant_lines(bills_item: DataFrame, bills_head: DataFrame,
                start: dt.date | None, end: dt.date | None) -> DataFrame:
    """In-range lines joined to the store codes of their receipt headers."""
    return lines_in_range(bills_item, start, end).join(receipt_plants(bills_head), "billnum")


def coupon_lines(bills_item: DataFrame, coupons: DataFrame, promos: DataFrame,
                 start: dt.date | None, end: dt.date | None,
                 exact_percent: bool = False) -> DataFrame:
    """In-range lines with what their coupon x promotion rows add.

    ``rows`` is the number of joined rows the line stands for (1 without a
    coupon), ``line_discount`` the discount they add by the mart's rule, NULL
    when none of them has a non-NULL term.  Lines and coupon terms meet on
    (billnum, material): the only shuffle of line-level data, and one that
    spreads both a hot product and a hot receipt.
    """
    terms = coupon_terms(coupons, promos, exact_percent).withColumnRenamed("bill", "billnum")
    joined = lines_in_range(bills_item, start, end).join(terms, ["billnum", "material"], "left")
    has_term = (F.col("amount_terms") > 0) | ((F.col("percent_terms") > 0) & F.col("gross").isNotNull())
    discount = F.when(
        has_term,
        F.coalesce(F.col("amount").cast("decimal(38,4)"), F.lit(0))
        + F.coalesce(F.col("factor") * F.col("gross"), F.lit(0)),
    )
    return joined.select(
        "billnum", "material", "calday", "gross", "qty",
        F.coalesce(F.col("coupon_rows"), F.lit(1)).alias("rows"),
        discount.alias("line_discount"),
    )


def receipt_measures(lines: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Per (*group, billnum): revenue, units and discount of the joined rows.

    Aggregated map-side before the shuffle on billnum, so what moves is
    receipt-level and a receipt with very many lines still ends as a few
    partial rows.
    """
    return lines.groupBy(*group, "billnum").agg(
        F.sum(F.col("gross") * F.col("rows")).alias("revenue"),
        F.sum(F.col("qty") * F.col("rows")).alias("units"),
        F.sum("line_discount").alias("discount"),
    )


def receipts_at_plants(receipts: DataFrame, bills_head: DataFrame,
                       group: tuple[str, ...] = ()) -> DataFrame:
    """Receipt measures per store code of the receipt, times its header copies.

    Header copies multiply every line of a receipt alike, so they factor out of
    the receipt's sums.
    """
    hc = F.col("head_copies")
    return receipts.join(receipt_plants(bills_head), "billnum").select(
        *group, "plant", "billnum",
        (F.col("revenue") * hc).alias("revenue"),
        (F.col("units") * hc).alias("units"),
        (F.col("discount") * hc).alias("discount"),
    )


def matched_coupon_numbers(bills_item: DataFrame, bills_head: DataFrame, coupons: DataFrame,
                           start: dt.date | None, end: dt.date | None,
                           period: Column | None = None, period_name: str | None = None) -> DataFrame:
    """Distinct ([period,] plant, coupon_num) of coupon rows joining an in-range line.

    Driven from the coupon side: coupon rows are kept when their (bill, material)
    has a line in range, which moves only the two keys of the lines, then meet
    their receipt's store codes, whose exchange is shared with the main line
    join.  With a period, a coupon counts in each period holding a matched line.
    """
    cp = (coupons.select(F.col("bill").alias("billnum"), "material", "coupon_num")
          .where(F.col("coupon_num").isNotNull() & F.col("billnum").isNotNull()
                 & F.col("material").isNotNull()))
    lines = lines_in_range(bills_item, start, end)
    group: tuple[str, ...] = ()
    if period is None:
        matched = cp.join(lines.select("billnum", "material"), ["billnum", "material"], "left_semi")
    else:
        group = (period_name,)
        keys = lines.select("billnum", "material", period.alias(period_name)).distinct()
        matched = cp.join(keys, ["billnum", "material"])
    return (matched.join(receipt_plants(bills_head), "billnum")
            .select(*group, "plant", "coupon_num").distinct())


def traffic_totals(traffic: DataFrame, start: dt.date | None = None,
                   end: dt.date | None = None) -> DataFrame:
    """Footfall per trimmed store code, over all dates or over [start, end]."""
    if start is not None:
        traffic = traffic.where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
    return (
        traffic.select(rtrim_blanks("plant").alias("plant"), "quantity")
        .where(F.col("plant").isNotNull())
        .groupBy("plant")
        .agg(F.sum("quantity").alias("total_traffic"))
    )


def store_plants(stores: DataFrame) -> DataFrame:
    """Trimmed store codes with the number of store rows carrying each."""
    return (
        stores.select(rtrim_blanks("plant").alias("plant"))
        .where(F.col("plant").isNotNull())
        .groupBy("plant")
        .agg(F.count(F.lit(1)).alias("store_rows"))
    )


def store_lines(bills_item: DataFrame, bills_head: DataFrame, stores: DataFrame,
                start: dt.date | None = None, end: dt.date | None = None,
                within: DataFrame | None = None) -> DataFrame:
    """Lines joined to their receipts and to the store list, without coupons.

    ``weight`` is how many joined rows each line stands for: header copies times
    store rows of that code.  Receipts meet the store list at receipt grain with a
    size-checked broadcast, so a hot store never forms one skewed join partition.
    Lines of a large table are dealt by receipt, over as many tasks as ``bills_item``
    needs, or the stored table ``within`` that it filters.
    """
    tasks = tasks_for(within if within is not None else bills_item)
    receipts = receipt_plants(bills_head, tasks).join(
        bounded_broadcast(store_plants(stores), within=stores), "plant")
    receipts = receipts.select("billnum", "plant",
                               (F.col("head_copies") * F.col("store_rows")).alias("weight"))
    if start is None:
        items = bills_item
    else:
        items = bills_item.where((F.col("calday") >= F.lit(start)) & (F.col("calday") <= F.lit(end)))
    lines = items.where(F.col("billnum").isNotNull()).select(
        "billnum", "billitem", "material", "qty", "calday", gross().alias("gross"))
    return deal(lines, tasks, "billnum").join(receipts, "billnum")
