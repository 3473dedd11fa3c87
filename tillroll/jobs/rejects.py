"""Loading lookup files that contain malformed rows.

The good rows replace the stored lookup, the bad ones go to a table of their own with
their cause.  A file with too many bad rows is refused: it is probably the wrong file, or
was cut off, and the stored rows are worth more.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.jobs.loads import load_full, read_stored
from tillroll.sources.files import read_with_faults

REJECT_LIMIT = 10

REJECTED_ROWS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("fault", T.StringType()),
    T.StructField("rejected_at", T.TimestampType()),
])


@dataclasses.dataclass(frozen=True)
class FileLoad:
    """What became of one file; ``rows_stored`` counts the lookup's rows afterwards."""

    table_name: str
    rows_read: int
    rows_rejected: int
    loaded: bool
    rows_stored: int


def load_with_rejects(spark: SparkSession, path: str, store_root: str, table: str,
                      reject_limit: int = REJECT_LIMIT) -> FileLoad:
    """Replace the stored lookup ``table`` with the good rows of a delimited file, unless
    ``reject_limit`` rows or more are malformed.

    The malformed rows are added to the table of rejected rows either way, in the pass
    that counts them.  A repeated load adds them again, with its own time.
    """
    rows = read_with_faults(spark, path, schemas.TABLES[table], multiline=True)
    seen = Observation()
    counted = rows.observe(seen, F.count(F.lit(1)).alias("read"), F.count("fault").alias("rejected"))
    counted.where(F.col("fault").isNotNull()).select(
        F.lit(table).alias("table_name"), "file", "raw_text", "fault", F.current_timestamp().alias("rejected_at"),
    ).write.mode("append").parquet(f"{store_root}/rejected_rows")
    counts = seen.get
    loaded = counts["rejected"] < reject_limit
    if loaded:
        good = rows.where(F.col("fault").isNull()).select(*schemas.TABLES[table].names)
        stored = load_full(spark, good, f"{store_root}/{table}", table)
    else:
        stored = read_stored(spark, f"{store_root}/{table}", table).count()
    return FileLoad(table, counts["read"], counts["rejected"], loaded, stored)


def read_rejected(spark: SparkSession, store_root: str) -> DataFrame:
    """All rows that loads under ``store_root`` have set aside."""
    return spark.read.schema(REJECTED_ROWS).parquet(f"{store_root}/rejected_rows")
