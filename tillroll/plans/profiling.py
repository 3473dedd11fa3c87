"""Distribution profiling: how rows would spread over n buckets by a candidate
key, one skew score per table and key, and the heaviest key values.

Buckets use the first 8 hex digits of the md5 of the key's text, so the same
spread can be reproduced in any SQL engine.  All counting is a grouped
aggregation with map-side partial counts; the n-bucket frame is generated by
``spark.range`` so empty buckets appear with 0 rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import hash_bucket, rtrim_blanks
from tillroll.operators.ranking import top_k_per_group
from tillroll.sources.tables import read_retail

DEFAULT_BUCKETS = 64
HEAVY_TOP = 10

# (table, key) pairs profiled for skew: footfall by day, receipts by number.
SKEW_PAIRS = [("traffic", "date"), ("bills_head", "billnum"), ("bills_item", "billnum")]
# Candidate distribution and join keys inspected for heavy values.
HEAVY_PAIRS = [("bills_item", "material"), ("bills_head", "plant"),
               ("traffic", "plant"), ("traffic", "date")]


def key_text(df: DataFrame, key: str) -> Column:
    """A key as text: dates ``yyyy-MM-dd``, integers in decimal, text without
    trailing blanks."""
    dtype = df.schema[key].dataType
    if isinstance(dtype, T.DateType):
        return F.date_format(F.col(key), "yyyy-MM-dd")
    if isinstance(dtype, T.StringType):
        return rtrim_blanks(key)
    return F.col(key).cast("string")


def bucket_counts(df: DataFrame, key: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows per bucket 0..n-1 (empty buckets included); NULL keys in bucket -1."""
    spark = df.sparkSession
    counted = (
        df.select(F.coalesce(hash_bucket(key_text(df, key), n), F.lit(-1)).alias("bucket"))
        .groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"))
    )
    all_buckets = spark.range(n).select(F.col("id").cast("int").alias("bucket"))
    nulls = counted.where(F.col("bucket") == -1)
    filled = all_buckets.join(counted, "bucket", "left").select(
        "bucket", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
    return filled.unionByName(nulls.select("bucket", F.col("rows").cast("bigint")))


def distribution_histogram(t: dict[str, DataFrame], table: str = "bills_item",
                           key: str = "billnum", n: int = DEFAULT_BUCKETS) -> DataFrame:
    """How the rows of ``table`` spread over ``n`` buckets of ``key``."""
    return bucket_counts(t[table], key, n)


def skew_coefficient(t: dict[str, DataFrame], n: int = DEFAULT_BUCKETS,
                     pairs: list[tuple[str, str]] = SKEW_PAIRS) -> DataFrame:
    """100 x sample standard deviation / mean of the n bucket counts per pair.

    Rows with a NULL key are left out; an empty table scores 0.
    """
    parts = []
    for table, key in pairs:
        counts = bucket_counts(t[table], key, n).where(F.col("bucket") >= 0)
        score = F.coalesce(
            F.try_divide(100.0 * F.stddev_samp("rows"), F.avg("rows")), F.lit(0.0))
        parts.append(counts.agg(score.alias("skew")).select(
            F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "skew"))
    return reduce(DataFrame.unionByName, parts)


def heavy_keys(t: dict[str, DataFrame], k: int = HEAVY_TOP,
               pairs: list[tuple[str, str]] = HEAVY_PAIRS) -> DataFrame:
    """The k most frequent non-NULL values of each candidate key, ties kept,
    with their share of all rows of the table."""
    parts = []
    for table, key in pairs:
        df = t[table]
        counts = (
            df.select(key_text(df, key).alias("key_value"))
            .groupBy("key_value").agg(F.count(F.lit(1)).alias("rows"))
        )
        # The table's row count is one number, answered from Parquet footers.
        total = df.count()
        parts.append(
            counts.where(F.col("key_value").isNotNull())
            .withColumn("table_name", F.lit(table)).withColumn("key_column", F.lit(key))
            .withColumn("all_rows", F.lit(total))
        )
    ranked = top_k_per_group(reduce(DataFrame.unionByName, parts), ["table_name", "key_column"],
                             [F.desc("rows")], k, salt_key=F.col("key_value"))
    return ranked.select("table_name", "key_column", "key_value", "rows",
                         (F.col("rows") / F.col("all_rows")).alias("share"),
                         F.col("rank").cast("int"))


def _runner(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(read_retail(spark, source_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__doc__.splitlines()[0]}  Reads the tables under ``source_dir``."
    return run


run_distribution_histogram = _runner(distribution_histogram)
run_skew_coefficient = _runner(skew_coefficient)
run_heavy_keys = _runner(heavy_keys)


# Reference SQL (DuckDB).
_BUCKET = "CAST(('0x' || substr(md5({key}), 1, 8))::UBIGINT % 64 AS INTEGER)"

DISTRIBUTION_HISTOGRAM_SQL = """
WITH b AS (SELECT coalesce({bucket}, -1) AS bucket FROM bills_item),
c AS (SELECT bucket, count(*) AS rows FROM b GROUP BY bucket),
a AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(64))
SELECT a.bucket, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows FROM a LEFT JOIN c ON c.bucket = a.bucket
UNION ALL SELECT bucket, rows FROM c WHERE bucket = -1
""".format(bucket=_BUCKET.format(key="CAST(billnum AS VARCHAR)"))

SKEW_COEFFICIENT_SQL = "\nUNION ALL\n".join(
    """SELECT '{tb}' AS table_name, '{key}' AS key_column,
       coalesce(100 * stddev_samp(rows) / NULLIF(avg(rows), 0), 0) AS skew
FROM (SELECT a.range AS bucket, coalesce(c.rows, 0) AS rows FROM range(64) a LEFT JOIN
      (SELECT {bucket} AS bucket, count(*) AS rows FROM {tb} WHERE {key} IS NOT NULL GROUP BY 1) c
      ON c.bucket = a.range)""".format(tb=tb, key=key, bucket=_BUCKET.format(key=expr))
    for tb, key, expr in [("traffic", "date", "strftime(date, '%Y-%m-%d')"),
                          ("bills_head", "billnum", "CAST(billnum AS VARCHAR)"),
                          ("bills_item", "billnum", "CAST(billnum AS VARCHAR)")])

HEAVY_KEYS_SQL = "\nUNION ALL\n".join(
    """SELECT * FROM (
  SELECT '{tb}' AS table_name, '{key}' AS key_column, key_value, rows,
         rows::DOUBLE / (SELECT count(*) FROM {tb}) AS share,
         CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank
  FROM (SELECT {expr} AS key_value, count(*) AS rows FROM {tb} WHERE {key} IS NOT NULL GROUP BY 1))
WHERE rank <= 10""".format(tb=tb, key=key, expr=expr)
    for tb, key, expr in [("bills_item", "material", "CAST(material AS VARCHAR)"),
                          ("bills_head", "plant", "rtrim(plant)"),
                          ("traffic", "plant", "rtrim(plant)"),
                          ("traffic", "date", "strftime(date, '%Y-%m-%d')")])
