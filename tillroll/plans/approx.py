"""Approximate measures for dashboards over all history.

* Distinct receipts and products use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation: fixed-size sketches merged across
  partitions, never a shuffle of the distinct values themselves.
* Receipt-value quantiles use ``percentile_approx`` (Greenwald-Khanna summaries)
  with an accuracy of 1/5000 of the rank.
* Frequent products use a mergeable Misra-Gries summary, which can be fed batch
  by batch as lines stream in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.functions.money import gross
from tillroll.functions.text import rtrim_blanks
from tillroll.operators.sketches import misra_gries
from tillroll.sources.tables import read_retail

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 5000
# Products on at least this share of lines are reported; estimates may fall
# short by at most SHARE_ERROR of all lines.
MIN_SHARE = 0.01
SHARE_ERROR = 0.001


def approx_receipts_by_store(t: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct receipts per store and month."""
    heads = t["bills_head"].select(rtrim_blanks("plant").alias("plant"), "calday", "billnum") \
        .where(F.col("plant").isNotNull() & F.col("calday").isNotNull())
    return heads.groupBy("plant", month_start(F.col("calday")).alias("month_start")).agg(
        F.approx_count_distinct("billnum", DISTINCT_RSD).alias("receipts_est"))


def approx_materials_by_store(t: dict[str, DataFrame]) -> DataFrame:
    """Estimated distinct products sold per store over all dates.

    Lines meet their receipt's store code on billnum; the sketch is built per
    store with partial aggregation, so a hot store costs no more than others.
    """
    heads = t["bills_head"].select("billnum", rtrim_blanks("plant").alias("plant")) \
        .where(F.col("plant").isNotNull() & F.col("billnum").isNotNull())
    lines = t["bills_item"].select("billnum", "material").where(F.col("billnum").isNotNull())
    return lines.join(heads, "billnum").groupBy("plant").agg(
        F.approx_count_distinct("material", DISTINCT_RSD).alias("materials_est"))


def approx_bill_value_quantiles(t: dict[str, DataFrame]) -> DataFrame:
    """Approximate median and 90th percentile of receipt value per store, with
    the exact number of receipts."""
    values = (
        t["bills_item"].where(F.col("billnum").isNotNull())
        .groupBy("billnum").agg(F.sum(gross()).alias("value"))
        .where(F.col("value").isNotNull())
    )
    heads = t["bills_head"].select("billnum", rtrim_blanks("plant").alias("plant")) \
        .where(F.col("plant").isNotNull() & F.col("billnum").isNotNull()).distinct()
    receipts = heads.join(values, "billnum")
    return receipts.groupBy("plant").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.percentile_approx(F.col("value").cast("double"), 0.5, QUANTILE_ACCURACY).alias("p50"),
        F.percentile_approx(F.col("value").cast("double"), 0.9, QUANTILE_ACCURACY).alias("p90"),
    )


def approx_frequent_materials(t: dict[str, DataFrame], min_share: float = MIN_SHARE,
                              error: float = SHARE_ERROR) -> DataFrame:
    """Products on at least ``min_share`` of all lines, with lower-bound counts.

    With ``k = ceil(1 / error)`` counters per partition the total undercount is
    below ``error`` x N, so reporting estimates of at least
    ``(min_share - error) x N`` returns every product at or above
    ``min_share`` and none below ``min_share - error``.
    """
    lines = t["bills_item"]
    total = lines.count()
    k = int(1 / error) + 1
    summary = misra_gries(lines, "material", k)
    return summary.where(F.col("count") >= F.lit((min_share - error) * total)).select(
        F.col("item").alias("material"), F.col("count").alias("lines_est"))


def _runner(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(read_retail(spark, source_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__doc__.splitlines()[0]}  Reads the tables under ``source_dir``."
    return run


run_approx_receipts_by_store = _runner(approx_receipts_by_store)
run_approx_materials_by_store = _runner(approx_materials_by_store)
run_approx_bill_value_quantiles = _runner(approx_bill_value_quantiles)
run_approx_frequent_materials = _runner(approx_frequent_materials)
