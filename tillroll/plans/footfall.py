"""Footfall from the entrance counters: totals, daily and hourly profiles,
completeness, anomalies, conversion and a short-term forecast.

Store codes are compared and reported without trailing blanks; case matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.text import rtrim_blanks
from tillroll.operators.mart import store_plants
from tillroll.sources.tables import bounded_broadcast, read_retail

# Opening hours covered by the counters (first and last hour of a slot).
FIRST_HOUR = 8
LAST_HOUR = 22
# A single reading above this many visitors is implausible (stuck counters
# report 9999).
MAX_PLAUSIBLE_READING = 5000
FORECAST_DAYS = 14
FORECAST_WEEKS = 8


def _hour(time_col: str = "time") -> F.Column:
    return F.expr(f"try_cast(substring({time_col}, 1, 2) AS INT)")


def traffic_by_store(t: dict[str, DataFrame]) -> DataFrame:
    """Total footfall and readings per store code over all loaded dates."""
    tr = t["traffic"]
    return tr.groupBy(rtrim_blanks("plant").alias("plant")).agg(
        F.sum("quantity").alias("total_traffic"),
        F.count(F.lit(1)).alias("readings"),
    )


def store_footfall_daily(t: dict[str, DataFrame]) -> DataFrame:
    """Visitors per store and day, with the number of counters reporting."""
    tr = t["traffic"].where(F.col("date").isNotNull())
    return tr.groupBy(rtrim_blanks("plant").alias("plant"), "date").agg(
        F.sum("quantity").alias("visitors"),
        F.count_distinct("frame_id").alias("counters"),
        F.count(F.lit(1)).alias("readings"),
    )


def footfall_hourly_profile(t: dict[str, DataFrame]) -> DataFrame:
    """Average visitors per store by hour of day, over the days with readings."""
    tr = t["traffic"].where(F.col("date").isNotNull() & F.col("time").isNotNull())
    per = tr.groupBy(rtrim_blanks("plant").alias("plant"), _hour().alias("hour")).agg(
        F.sum("quantity").alias("visitors"),
        F.count_distinct("date").alias("days"),
    )
    return per.select("plant", "hour", "visitors", "days",
                      (F.col("visitors") / F.col("days")).alias("avg_visitors"))


def footfall_missing_hours(t: dict[str, DataFrame]) -> DataFrame:
    """Per counter: hourly slots expected between its first and last day, slots
    with a reading, and the missing ones.

    Expected slots are counted arithmetically (days x opening hours), so no
    calendar of slots is generated.
    """
    tr = t["traffic"].where(F.col("frame_id").isNotNull())
    hour = _hour()
    in_hours = hour.between(FIRST_HOUR, LAST_HOUR) & F.col("date").isNotNull()
    per = tr.groupBy("frame_id").agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.count_distinct(F.when(in_hours, F.col("date")), F.when(in_hours, hour)).alias("present"),
    )
    slots_per_day = LAST_HOUR - FIRST_HOUR + 1
    expected = F.coalesce(
        (F.datediff("last_day", "first_day") + 1) * F.lit(slots_per_day), F.lit(0)
    ).cast("bigint")
    return per.select(
        "frame_id", "first_day", "last_day",
        expected.alias("expected"),
        F.col("present").cast("bigint").alias("present"),
        (expected - F.col("present")).cast("bigint").alias("missing"),
    )


def footfall_anomalies(t: dict[str, DataFrame]) -> DataFrame:
    """Readings that are NULL, negative, implausibly large, or that conflict with
    another reading of the same counter slot; the first failing rule is the reason.

    Conflicts are found by aggregating each (counter, date, time) slot and joining
    the slot's min and max back, which stays balanced even for a hot slot.
    """
    tr = t["traffic"]
    keys = ["frame_id", "date", "time"]
    slots = (
        tr.where(F.col("frame_id").isNotNull() & F.col("date").isNotNull()
                 & F.col("time").isNotNull() & F.col("quantity").isNotNull())
        .groupBy(*keys)
        .agg(F.min("quantity").alias("q_min"), F.max("quantity").alias("q_max"))
        .where(F.col("q_min") != F.col("q_max"))
        .select(*keys, F.lit(True).alias("conflict"))
    )
    flagged = tr.join(slots, keys, "left")
    reason = (
        F.when(F.col("quantity").isNull(), F.lit("null_quantity"))
        .when(F.col("quantity") < 0, F.lit("negative"))
        .when(F.col("quantity") > MAX_PLAUSIBLE_READING, F.lit("too_large"))
        .when(F.col("conflict"), F.lit("conflict"))
    )
    return (
        flagged.select("plant", "date", "time", "frame_id", "quantity", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def daily_conversion(t: dict[str, DataFrame]) -> DataFrame:
    """Receipts divided by visitors per store and day, with that day's footfall only."""
    known = bounded_broadcast(store_plants(t["stores"]).select("plant"), within=t["stores"])
    receipts = (
        t["bills_head"].where(F.col("calday").isNotNull())
        .groupBy(rtrim_blanks("plant").alias("plant"), F.col("calday").alias("day"))
        .agg(F.count_distinct("billnum").alias("receipts"))
    )
    visitors = (
        t["traffic"].where(F.col("date").isNotNull())
        .groupBy(rtrim_blanks("plant").alias("plant"), F.col("date").alias("day"))
        .agg(F.sum("quantity").alias("visitors"))
    )
    days = receipts.join(visitors, ["plant", "day"], "full").join(known, "plant", "left_semi")
    v = F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint")
    return days.select(
        "plant", "day",
        F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
        v.alias("visitors"),
        F.try_divide(F.coalesce(F.col("receipts"), F.lit(0)).cast("double"), v.cast("double"))
        .alias("conversion"),
    )


def footfall_forecast(t: dict[str, DataFrame], horizon_days: int = FORECAST_DAYS,
                      weeks: int = FORECAST_WEEKS, as_of=None) -> DataFrame:
    """Daily visitors per store for the ``horizon_days`` after its last reading.

    Seasonal median: the forecast for a day is the median of the same weekday's
    daily totals over the store's last ``weeks`` weeks of readings.  The median
    keeps the few days with several times the usual volume from pulling the
    forecast up.  Impossible readings (NULL, negative, above the plausible
    maximum) are left out.  With ``as_of`` only readings up to that day are used,
    to measure the forecast on later days.  Every step is a grouping or a
    per-store window over daily totals, with approximate medians merged across
    partitions, so the job scales with stores x days, not with readings.
    """
    traffic = t["traffic"] if as_of is None else t["traffic"].where(F.col("date") <= F.lit(as_of))
    valid = (
        traffic.where(F.col("date").isNotNull() & F.col("quantity").between(0, MAX_PLAUSIBLE_READING))
        .select(rtrim_blanks("plant").alias("plant"), "date", "quantity")
        .where(F.col("plant").isNotNull())
    )
    daily = valid.groupBy("plant", "date").agg(F.sum("quantity").alias("visitors"))
    daily = daily.withColumn("last_date", F.max("date").over(Window.partitionBy("plant")))
    recent = daily.where(F.datediff("last_date", "date") < 7 * weeks)
    weekday = (F.dayofweek("date") + 5) % 7 + 1
    profile = recent.groupBy("plant", weekday.alias("weekday")).agg(
        F.percentile_approx("visitors", 0.5).alias("weekday_median"),
        F.count(F.lit(1)).alias("basis_days"))
    stores = recent.groupBy("plant").agg(F.max("last_date").alias("last_date"))
    horizon = stores.select(
        "plant",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days)))
        .alias("forecast_date"),
    ).withColumn("weekday", ((F.dayofweek("forecast_date") + 5) % 7 + 1))
    return horizon.join(profile, ["plant", "weekday"], "left").select(
        "plant", "forecast_date", F.col("weekday").cast("int").alias("weekday"),
        F.col("weekday_median").cast("double").alias("forecast_visitors"),
        F.coalesce(F.col("basis_days"), F.lit(0)).cast("bigint").alias("basis_days"),
    )


def _runner(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(read_retail(spark, source_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__doc__.splitlines()[0]}  Reads the tables under ``source_dir``."
    return run


def footfall_completed(t: dict[str, DataFrame]) -> DataFrame:
    """Every counter's visitors for each opening hour, from its first to its last day.

    A counter is a store code and a counter id.  Readings without a date, outside opening
    hours or outside 0 to ``MAX_PLAUSIBLE_READING`` visitors are ignored, and of several
    for one date and time the largest counts.  An hour without a reading takes the
    counter's mean at that hour (NULL if it never had one) and is marked ``filled``.
    """
    readings = t["traffic"].select(rtrim_blanks("plant").alias("plant"), rtrim_blanks("frame_id").alias("frame_id"), "date",
                                   rtrim_blanks("time").alias("time"), _hour().alias("hour"), "quantity")
    valid = readings.where(F.col("frame_id").isNotNull() & F.col("date").isNotNull() & F.col("hour").between(FIRST_HOUR, LAST_HOUR)
                           & F.col("quantity").between(0, MAX_PLAUSIBLE_READING))
    measured = (valid.groupBy("plant", "frame_id", "date", "hour", "time").agg(F.max("quantity").alias("quantity"))
                .groupBy("plant", "frame_id", "date", "hour").agg(F.sum("quantity").cast("double").alias("measured")))
    days = measured.groupBy("plant", "frame_id").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    hours = days.select("plant", "frame_id", F.explode(F.sequence("first", "last")).alias("date")).select(
        "*", F.explode(F.sequence(F.lit(FIRST_HOUR), F.lit(LAST_HOUR))).alias("hour"))
    same = F.col("h.plant").eqNullSafe(F.col("m.plant"))
    for name in ("frame_id", "date", "hour"):
        same = same & (F.col(f"h.{name}") == F.col(f"m.{name}"))
    usual = F.avg("measured").over(Window.partitionBy("h.plant", "h.frame_id", "h.hour"))
    return hours.alias("h").join(measured.alias("m"), same, "left").select(
        "h.plant", "h.frame_id", "h.date", "h.hour", F.coalesce("measured", usual).alias("visitors"),
        F.col("measured").isNull().alias("filled"))


run_traffic_by_store = _runner(traffic_by_store)
run_store_footfall_daily = _runner(store_footfall_daily)
run_footfall_hourly_profile = _runner(footfall_hourly_profile)
run_footfall_missing_hours = _runner(footfall_missing_hours)
run_daily_conversion = _runner(daily_conversion)
run_footfall_forecast = _runner(footfall_forecast)
run_footfall_completed = _runner(footfall_completed)


# Reference SQL (DuckDB).
TRAFFIC_BY_STORE_SQL = """
SELECT rtrim(plant) AS plant, CAST(sum(quantity) AS BIGINT) AS total_traffic, count(*) AS readings
FROM traffic GROUP BY 1
"""

STORE_FOOTFALL_DAILY_SQL = """
SELECT rtrim(plant) AS plant, date, CAST(sum(quantity) AS BIGINT) AS visitors,
       count(DISTINCT frame_id) AS counters, count(*) AS readings
FROM traffic WHERE date IS NOT NULL GROUP BY 1, 2
"""

FOOTFALL_HOURLY_PROFILE_SQL = """
SELECT rtrim(plant) AS plant, TRY_CAST(substr(time, 1, 2) AS INTEGER) AS hour,
       CAST(sum(quantity) AS BIGINT) AS visitors, count(DISTINCT date) AS days,
       sum(quantity)::DOUBLE / count(DISTINCT date) AS avg_visitors
FROM traffic WHERE date IS NOT NULL AND time IS NOT NULL GROUP BY 1, 2
"""

FOOTFALL_MISSING_HOURS_SQL = """
WITH f AS (SELECT frame_id, min(date) AS first_day, max(date) AS last_day
           FROM traffic WHERE frame_id IS NOT NULL GROUP BY 1),
p AS (SELECT frame_id, count(*) AS present FROM (
        SELECT DISTINCT frame_id, date, TRY_CAST(substr(time, 1, 2) AS INTEGER) AS h
        FROM traffic WHERE frame_id IS NOT NULL AND date IS NOT NULL
          AND TRY_CAST(substr(time, 1, 2) AS INTEGER) BETWEEN 8 AND 22) GROUP BY 1)
SELECT f.frame_id, f.first_day, f.last_day,
       CAST(coalesce((f.last_day - f.first_day + 1) * 15, 0) AS BIGINT) AS expected,
       CAST(coalesce(p.present, 0) AS BIGINT) AS present,
       CAST(coalesce((f.last_day - f.first_day + 1) * 15, 0) - coalesce(p.present, 0) AS BIGINT) AS missing
FROM f LEFT JOIN p ON p.frame_id = f.frame_id
"""

FOOTFALL_ANOMALIES_SQL = """
WITH c AS (SELECT frame_id, date, time FROM traffic
           WHERE frame_id IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL
             AND quantity IS NOT NULL
           GROUP BY 1, 2, 3 HAVING min(quantity) <> max(quantity))
SELECT * FROM (
  SELECT t.plant, t.date, t.time, t.frame_id, t.quantity,
         CASE WHEN t.quantity IS NULL THEN 'null_quantity' WHEN t.quantity < 0 THEN 'negative'
              WHEN t.quantity > 5000 THEN 'too_large'
              WHEN c.frame_id IS NOT NULL THEN 'conflict' END AS reason
  FROM traffic t LEFT JOIN c ON c.frame_id = t.frame_id AND c.date = t.date AND c.time = t.time)
WHERE reason IS NOT NULL
"""

DAILY_CONVERSION_SQL = """
WITH k AS (SELECT DISTINCT rtrim(plant) AS plant FROM stores WHERE plant IS NOT NULL),
r AS (SELECT rtrim(plant) AS plant, calday AS day, count(DISTINCT billnum) AS receipts
      FROM bills_head WHERE calday IS NOT NULL GROUP BY 1, 2),
v AS (SELECT rtrim(plant) AS plant, date AS day, sum(quantity) AS visitors
      FROM traffic WHERE date IS NOT NULL GROUP BY 1, 2),
d AS (SELECT coalesce(r.plant, v.plant) AS plant, coalesce(r.day, v.day) AS day,
             coalesce(r.receipts, 0) AS receipts, CAST(coalesce(v.visitors, 0) AS BIGINT) AS visitors
      FROM r FULL JOIN v ON r.plant = v.plant AND r.day = v.day)
SELECT plant, day, receipts, visitors, receipts::DOUBLE / NULLIF(visitors, 0) AS conversion
FROM d WHERE plant IN (SELECT plant FROM k)
"""

FOOTFALL_COMPLETED_SQL = """
WITH readings AS (
  SELECT rtrim(plant, ' ') AS plant, rtrim(frame_id, ' ') AS frame_id, date, rtrim(time, ' ') AS time,
         try_cast(substr(time, 1, 2) AS INT) AS hour, quantity
  FROM traffic WHERE date IS NOT NULL AND frame_id IS NOT NULL AND quantity BETWEEN 0 AND 5000),
slots AS (SELECT plant, frame_id, date, hour, time, max(quantity) AS quantity FROM readings
          WHERE hour BETWEEN 8 AND 22 GROUP BY ALL),
measured AS (SELECT plant, frame_id, date, hour, sum(quantity)::DOUBLE AS visitors FROM slots GROUP BY ALL),
days AS (SELECT plant, frame_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
         FROM measured GROUP BY plant, frame_id),
hours AS (SELECT *, unnest(range(8, 23))::INT AS hour FROM days)
SELECT h.plant, h.frame_id, h.date, h.hour,
       coalesce(m.visitors, avg(m.visitors) OVER (PARTITION BY h.plant, h.frame_id, h.hour)) AS visitors,
       m.visitors IS NULL AS filled
FROM hours h LEFT JOIN measured m ON h.plant IS NOT DISTINCT FROM m.plant AND h.frame_id = m.frame_id
  AND h.date = m.date AND h.hour = m.hour
"""
