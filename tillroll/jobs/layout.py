"""Physical layout jobs: receipt tables bucketed on the receipt number,
de-duplicated copies of the receipt tables, quarantine tables of rows that fail
a check, and the enriched line fact partitioned by month.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.plans import footfall, promotions, quality
from tillroll.session import run_folder
from tillroll.sources.tables import read_retail

# A bucket is read by one task: five million receipt lines are about 150 MB of Parquet.
LINES_PER_BUCKET = 5_000_000
FEWEST_BUCKETS, MOST_BUCKETS = 16, 65_536  # Spark refuses tables of more than 100,000 buckets


def bucket_count(lines: int) -> int:
    """Buckets for a table of ``lines`` rows: a power of two, so that tables of different
    sizes still join bucket by bucket after coalescing."""
    needed = -(-lines // LINES_PER_BUCKET)
    return min(MOST_BUCKETS, max(FEWEST_BUCKETS, 1 << max(0, needed - 1).bit_length()))


def write_bucketed(df: DataFrame, table_name: str, path: str, buckets: int,
                   key: str = "billnum") -> DataFrame:
    """Store ``df`` as a catalog table bucketed and sorted by ``key``.

    The frame is first hash-partitioned into exactly ``buckets`` partitions on
    the key, the same hash the bucketing uses, so each task writes one bucket
    file.  Two tables bucketed alike on the key join without a shuffle.
    """
    (df.repartition(buckets, key)
     .write.mode("errorifexists")
     .format("parquet")
     .option("compression", "zstd")
     .option("path", path)
     .bucketBy(buckets, key)
     .sortBy(key)
     .saveAsTable(table_name))
    return df.sparkSession.table(table_name)


def bucketed_bill_layout(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                         buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Write bills_head and bills_item bucketed alike on billnum; returns both
    tables as read back from the catalog.  The number of buckets follows from the
    number of lines unless it is given."""
    buckets = buckets or bucket_count(tables["bills_item"].count())
    suffix = uuid.uuid4().hex[:8]
    head = write_bucketed(tables["bills_head"], f"bills_head_{suffix}", f"{root}/bills_head", buckets)
    item = write_bucketed(tables["bills_item"], f"bills_item_{suffix}", f"{root}/bills_item", buckets)
    return head, item


def dedup_facts(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, int]:
    """Write copies of bills_head and bills_item keeping one of each exact
    repeated row; returns the rows removed per table."""
    removed = {}
    for name in ("bills_head", "bills_item"):
        df = tables[name]
        path = f"{root}/{name}"
        df.dropDuplicates().write.mode("errorifexists").option("compression", "zstd").parquet(path)
        removed[name] = df.count() - spark.read.parquet(path).count()
    return removed


def write_split(tagged: DataFrame, quarantine_path: str, clean_path: str | None = None) -> None:
    """Store rows with a ``reason`` in the quarantine table and, when asked, the
    passing rows (without the reason) in the clean table."""
    tagged.where(F.col("reason").isNotNull()).write.mode("errorifexists") \
        .option("compression", "zstd").parquet(quarantine_path)
    if clean_path:
        tagged.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists") \
            .option("compression", "zstd").parquet(clean_path)


# Runners over a folder of source tables, each in a fresh folder of its own.

def run_bucketed_bill_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lay out the receipt tables bucketed on billnum; return the lines read back."""
    root = run_folder(spark, "bucketed_bill_layout")
    _, item = bucketed_bill_layout(spark, read_retail(spark, source_dir), root)
    return item


def run_dedup_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write de-duplicated receipt tables; return the de-duplicated lines."""
    root = run_folder(spark, "dedup_facts")
    dedup_facts(spark, read_retail(spark, source_dir), root)
    return spark.read.schema(schemas.BILLS_ITEM).parquet(f"{root}/bills_item")


def run_unmatched_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine coupons that cannot apply; return the quarantine table."""
    path = f"{run_folder(spark, 'unmatched_coupons')}/quarantine"
    promotions.unmatched_coupons(read_retail(spark, source_dir)) \
        .write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def run_footfall_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine impossible or conflicting readings; return the quarantine table."""
    path = f"{run_folder(spark, 'footfall_anomalies')}/quarantine"
    footfall.footfall_anomalies(read_retail(spark, source_dir)) \
        .write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


def run_line_value_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split lines into quarantine and clean tables; return the quarantine table."""
    root = run_folder(spark, "line_value_check")
    write_split(quality.line_value_tagged(read_retail(spark, source_dir)),
                f"{root}/quarantine", f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine")


def run_receipt_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the enriched line fact partitioned by line month; return it."""
    path = f"{run_folder(spark, 'receipt_lines_enriched')}/lines"
    enriched = promotions.receipt_lines_enriched(read_retail(spark, source_dir))
    (enriched.withColumn("line_month", promotions.line_month(enriched))
     .write.mode("errorifexists").option("compression", "zstd")
     .partitionBy("line_month").parquet(path))
    return spark.read.schema(enriched.schema).parquet(path)


# Reference SQL (DuckDB): the lines as stored by the layout jobs.
BUCKETED_BILL_LAYOUT_SQL = "SELECT * FROM bills_item"
DEDUP_FACTS_SQL = "SELECT DISTINCT * FROM bills_item"
