"""The history of promotions, which every reload of the lookup overwrites.

Each full delivery of the promotions updates a stored history: what is new begins, what is
missing has ended, and what stays is left as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.dates import parse_day_text
from tillroll.functions.text import rtrim_blanks
from tillroll.operators import storage
from tillroll.operators.conform import conform
from tillroll.sources.tables import bounded_broadcast

PROMOTION = schemas.PROMOS.names
# ``delivered`` is the day of the latest delivery taken in, the same in every row.
HISTORY = T.StructType([*schemas.PROMOS.fields, *(T.StructField(n, T.DateType()) for n in ("valid_from", "valid_to", "delivered"))])


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """One row per promotion and unbroken run of deliveries that hold it; ``valid_to`` is
    NULL while the run lasts."""
    return storage.read_current(spark, history_dir, HISTORY)


def take_delivery(spark: SparkSession, promos: DataFrame, history_dir: str, day: dt.date) -> int:
    """Update the stored history with the promotions delivered on ``day``; returns its rows.

    Promotions are the same if all their columns are, NULLs included.  The latest delivery
    can be taken in again, also corrected: what it changed before is undone first.  An
    earlier one is an error.
    """
    known = read_history(spark, history_dir)
    latest = known.agg(F.max("delivered")).first()[0]
    if latest and day < latest:
        raise ValueError(f"the delivery of {day} is older than that of {latest}")
    before = F.lit(day - dt.timedelta(days=1))
    known = known.where(F.col("valid_from") < F.lit(day)).withColumn("valid_to", F.when(F.col("valid_to") < before, F.col("valid_to")))
    running = known.where(F.col("valid_to").isNull()).select(*PROMOTION, "valid_from", F.lit(False).alias("held"))
    delivered = conform(promos, schemas.PROMOS, "promos").select(
        *PROMOTION, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("held"))
    now = running.unionByName(delivered).groupBy(*PROMOTION).agg(F.max("valid_from").alias("valid_from"), F.max("held").alias("held")).select(
        *PROMOTION, F.coalesce("valid_from", F.lit(day)).alias("valid_from"), F.when(~F.col("held"), before).alias("valid_to"))
    history = known.where(F.col("valid_to").isNotNull()).drop("delivered").unionByName(now)
    return storage.replace_whole(spark, history.withColumn("delivered", F.lit(day)), history_dir)


def coupons_by_version(history: DataFrame, coupons: DataFrame) -> DataFrame:
    """The history with the number of distinct coupons used under each version, by their
    day; 0 where there are none.

    Versions with the same promotion id and dates are counted together, and coupons are
    reduced to distinct ones before they meet.
    """
    versions = history.drop("delivered").withColumn("until", F.coalesce("valid_to", F.lit(dt.date(9999, 12, 31))))
    key = ["coupon_promo", "valid_from", "until"]
    periods = bounded_broadcast(versions.select(*key).where(F.col("coupon_promo").isNotNull()).distinct())
    used = coupons.select(rtrim_blanks("coupon_promo").alias("coupon_promo"), parse_day_text(F.col("day")).alias("day"),
                          rtrim_blanks("coupon_num").alias("coupon_num")).dropna().distinct()
    counts = (used.join(periods, "coupon_promo").where(F.col("day").between(F.col("valid_from"), F.col("until")))
              .select(*key, "coupon_num").distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("coupons")))
    return versions.join(counts, key, "left").select(
        *PROMOTION, "valid_from", "valid_to", F.coalesce("coupons", F.lit(0)).cast("bigint").alias("coupons"))
