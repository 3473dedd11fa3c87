"""Reading corpus tables and the small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.session import run_folder

#: White space between words: blank and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
#: How tables of large rows are written.  A task that writes or reads a row group holds all of
#: it, and by default 100 rows are taken before its size is looked at.
LARGE_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.block.size": str(16 << 20)}


def read_corpus(spark: SparkSession, source_dir: str, name: str = "documents") -> DataFrame:
    """A corpus table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def keep(df: DataFrame, job: str, large_rows: bool = False) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: later steps, and repeats of lost tasks, read the stored
    rows instead of computing them again.  ``large_rows`` is for rows of a megabyte and more.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.options(**LARGE_ROWS if large_rows else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(column: str | Column = "text") -> Column:
    """The text, with NULL as the empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def fold_of(doc_id: str | Column = "doc_id", folds: int = 5) -> Column:
    """A stable fold number from the document's id; a NULL id counts as empty text."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def word_count(text: Column) -> Column:
    """Number of words: the places where a word begins."""
    return F.size(F.split(F.concat(F.lit(" "), text), rf"{SPACE}+(?!{SPACE}|$)")) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the texts of each hold about ``limit`` bytes at most.

    Batches are sized by rows, so a run of very long texts could otherwise exceed a
    worker's memory once its rows become Python objects.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * limit / max(limit, batch.column(column).nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def add_up(parts: DataFrame, size: int, tasks: int = 4) -> np.ndarray:
    """The sum of the arrays of doubles in column ``part``: in a few tasks, then here."""
    def add(batches):
        total = np.zeros(size)
        for batch in batches:
            for part in batch["part"]:
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    sums = parts.repartition(tasks).mapInArrow(add, "part binary")
    return sum((np.frombuffer(row["part"]) for row in sums.collect()), np.zeros(size))


def numbered(rows: DataFrame, group: str, job: str) -> DataFrame:
    """The rows with ``at``, their number from 0 inside their group, and ``n``, its size.

    Rows are numbered in the order of partitions and of rows inside them, where those of
    one group must be neighbours.  Only the runs of groups inside partitions are counted
    together, so a group may hold any share of all rows.
    """
    stored = keep(rows.withColumn("place", F.monotonically_increasing_id()), job)
    part = F.shiftright("place", 33)
    earlier = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (stored.groupBy(part.alias("part"), F.col(group).alias("of"))
            .agg(F.min("place").alias("first"), F.count("*").alias("size"))
            .select("part", "of", "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"),
                    F.sum("size").over(Window.partitionBy("of")).alias("n")))
    return (stored.join(runs, (part == F.col("part")) & F.col(group).eqNullSafe(F.col("of")))
            .select(*rows.columns, (F.col("place") - F.col("first") + F.col("before")).alias("at"), "n"))
