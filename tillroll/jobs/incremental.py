"""The cumulative store report maintained month by month.

Recomputing the cumulative report from the origin re-joins all history every
month.  Instead each month's lines are joined once (to receipts, coupons and
promotions) and reduced to compact state, stored one part per month:

* ``receipts``  per (plant, billnum): revenue, units and discount of the month's
  lines, already weighted by the join's repeats;
* ``coupons``   distinct (plant, coupon_num) matched by the month's lines;
* ``traffic``   footfall per plant dated in the month.

The report through a month aggregates the state parts up to it: sums add, and
receipts and coupon numbers are counted distinct across months, so a receipt
whose lines span two months still counts once.  Adding a month replaces that
month's parts, so repeating it changes nothing.  Several months may be added at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.dates import last_day_of_month, month_start
from tillroll.jobs.mart import BACKFILL_MONTHS
from tillroll.operators import storage
from tillroll.operators.mart import (
    coupon_lines,
    matched_coupon_numbers,
    receipt_measures,
    receipts_at_plants,
    traffic_totals,
)
from tillroll.plans.report import finish_report
from tillroll.session import run_folder
from tillroll.sources.tables import read_retail

RECEIPTS = T.StructType([
    T.StructField("plant", T.StringType()), T.StructField("billnum", T.LongType()),
    T.StructField("revenue", T.DecimalType(38, 2)), T.StructField("units", T.LongType()),
    T.StructField("discount", T.DecimalType(38, 4)),
])
COUPONS = T.StructType([T.StructField("plant", T.StringType()),
                        T.StructField("coupon_num", T.StringType())])
TRAFFIC = T.StructType([T.StructField("plant", T.StringType()),
                        T.StructField("total_traffic", T.LongType())])


def add_months(spark: SparkSession, tables: dict[str, DataFrame], state_root: str,
               months: list[dt.date]) -> None:
    """Fold the facts dated in ``months`` into the state, replacing these months' parts.

    Several months are folded by the same joins, so receipts and coupons, which aren't
    kept by month, move once for all of them.
    """
    first, last = min(months).replace(day=1), last_day_of_month(max(months))
    keys = [storage.month_key(m) for m in months]
    part = F.date_format(month_start(F.col("calday")), "yyyy-MM-dd")
    items = tables["bills_item"].where(part.isin(keys))
    lines = coupon_lines(items, tables["coupons"], tables["promos"], first, last).withColumn("part", part)
    per_receipt = receipts_at_plants(receipt_measures(lines, ("part",)), tables["bills_head"], ("part",)).select(
        "plant", "billnum",
        F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.col("units").cast("bigint").alias("units"),
        F.col("discount").cast("decimal(38,4)").alias("discount"), "part",
    )
    storage.replace_parts(spark, per_receipt, f"{state_root}/receipts", keys)
    matched = matched_coupon_numbers(items, tables["bills_head"], tables["coupons"], first, last, part, "part")
    storage.replace_parts(spark, matched, f"{state_root}/coupons", keys)
    for month, key in zip(months, keys):
        foot = traffic_totals(tables["traffic"], month.replace(day=1), last_day_of_month(month)).select(
            "plant", F.col("total_traffic").cast("bigint"))
        storage.replace_part(spark, foot, f"{state_root}/traffic", key)


def add_month(spark: SparkSession, tables: dict[str, DataFrame], state_root: str,
              month: dt.date) -> None:
    """Fold the facts dated in ``month`` into the state."""
    add_months(spark, tables, state_root, [month])


def _through(spark: SparkSession, table_dir: str, schema: T.StructType, last: dt.date) -> DataFrame:
    """The state's rows of every month up to ``last``, with their ``month``."""
    out = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("month", T.DateType())]))
    for key, (folder, rows) in storage.current_parts(spark, table_dir).items():
        if rows > 0 and key <= storage.month_key(last):
            part = spark.read.schema(schema).parquet(storage.part_path(table_dir, folder, key))
            out = out.unionByName(part.withColumn("month", F.lit(dt.date.fromisoformat(key))))
    return out


def cumulative_reports(spark: SparkSession, stores: DataFrame, state_root: str,
                       months: list[dt.date]) -> DataFrame:
    """The store report through the end of each of ``months``, keyed by ``report_end``.

    A receipt or coupon number counts from the first month that holds it, so one pass
    over the state gives the reports of all months.
    """
    ends = F.broadcast(spark.createDataFrame([(last_day_of_month(m),) for m in months], "report_end date"))

    def summed(monthly: DataFrame, *columns: str) -> DataFrame:
        return monthly.join(ends, F.col("month") <= F.col("report_end")).groupBy("report_end", "plant").agg(
            *[F.sum(c).alias(c) for c in columns])

    def counted(state: DataFrame, key: str, name: str) -> DataFrame:
        first = state.groupBy("plant", key).agg(F.min("month").alias("month"))
        return summed(first.groupBy("plant", "month").agg(F.count(F.lit(1)).alias(name)), name)

    receipts = _through(spark, f"{state_root}/receipts", RECEIPTS, max(months))
    amounts = receipts.groupBy("plant", "month").agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), F.sum("discount").alias("discount"))
    coupons = _through(spark, f"{state_root}/coupons", COUPONS, max(months))
    traffic = _through(spark, f"{state_root}/traffic", TRAFFIC, max(months))
    keys = ["report_end", "plant"]
    per_plant = (summed(amounts, "revenue", "units", "discount").join(counted(receipts, "billnum", "bills"), keys)
                 .join(counted(coupons, "coupon_num", "coupon_nums"), keys, "left"))
    return finish_report(per_plant, stores, summed(traffic, "total_traffic"), ("report_end",)).select(
        "report_end", *schemas.REPORT_COLUMNS)


def cumulative_report(spark: SparkSession, stores: DataFrame, state_root: str,
                      through: dt.date) -> DataFrame:
    """The store report over every month folded in up to ``through``."""
    return cumulative_reports(spark, stores, state_root, [through]).select(*schemas.REPORT_COLUMNS)


def update(spark: SparkSession, tables: dict[str, DataFrame], state_root: str,
           months: list[dt.date]) -> DataFrame:
    """Fold in the months and return the cumulative report after each, keyed by
    ``report_end``."""
    add_months(spark, tables, state_root, months)
    return cumulative_reports(spark, tables["stores"], state_root, months)


def run_store_report_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cumulative report of every month from January to June 2021."""
    root = run_folder(spark, "store_report_incremental")
    return update(spark, read_retail(spark, source_dir), root, BACKFILL_MONTHS)
