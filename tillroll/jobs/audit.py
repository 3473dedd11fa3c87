"""The audit log: validated, normalised messages appended with ids, time and user.

The log is append-only and kept apart from the data tables, so its rows survive
a build that fails after logging.  Ids continue after the current maximum and
are assigned without moving the batch: each row's id is its partition's offset
plus its position inside the partition.  The log's constraints are checked before a
batch is written: no id occurs twice, and id, time, level and message are never NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.session import run_folder
from tillroll.sources.tables import read_table

LEVELS = ("INFO", "ERROR")
REQUIRED = ("log_id", "log_timestamp", "log_type", "log_msg")


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    try:
        return spark.read.schema(schemas.LOGS).parquet(log_dir)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schemas.LOGS)
        raise


def normalise_messages(messages: DataFrame) -> DataFrame:
    """Upper-case levels, default empty messages, lower-case locations."""
    level = F.upper(F.col("log_type"))
    return messages.select(
        level.alias("log_type"),
        F.coalesce(F.col("log_msg"), F.lit("empty")).alias("log_msg"),
        F.lower(F.col("log_location")).alias("log_location"),
        (level == "ERROR").alias("is_error"),
    )


def append_log(spark: SparkSession, messages: DataFrame, log_dir: str,
               user: str | None = None) -> int:
    """Validate and append ``messages`` (log_type, log_msg, log_location).

    Only INFO and ERROR, in any case, are legal; one illegal or NULL level fails
    the whole batch before anything is written.  Returns the rows appended.
    """
    batch = normalise_messages(messages).persist()
    illegal = batch.where(F.col("log_type").isNull() | ~F.col("log_type").isin(*LEVELS)).count()
    if illegal:
        batch.unpersist()
        raise ValueError(f"{illegal} log messages have a level other than INFO or ERROR")
    start = read_log(spark, log_dir).agg(F.max("log_id")).first()[0] or 0
    # Ids: partition offset + position inside the partition; only the per-partition
    # counts (one row per partition) meet in a window.
    tagged = batch.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_pos", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pos", F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    stamped = tagged.join(F.broadcast(offsets), "_pid").select(
        (F.lit(start) + F.col("_off") + F.col("_pos") + 1).cast("bigint").alias("log_id"),
        F.current_timestamp().alias("log_timestamp"),
        "log_type", "log_msg", "log_location", "is_error",
        (F.lit(user) if user else F.current_user()).alias("log_user"),
    )
    try:
        return write_log(spark, stamped, log_dir)
    finally:
        batch.unpersist()


def write_log(spark: SparkSession, rows: DataFrame, log_dir: str) -> int:
    """Append complete log rows (all columns of the log); returns their number.

    A batch with a NULL in a required column, or with an id that occurs twice in it or
    is already in the log, is refused as a whole.  Only stored rows with ids in the
    batch's range are read for this; file statistics skip the rest.
    """
    batch = rows.select(*schemas.LOGS.names).persist()
    try:
        first, last, written = batch.agg(F.min("log_id"), F.max("log_id"), F.count(F.lit(1))).first()
        broken = {name: n for name, n in constraint_violations(batch).items() if n}
        if first is not None:
            stored = read_log(spark, log_dir).where(F.col("log_id").between(first, last)).select("log_id")
            taken = batch.join(stored, "log_id", "left_semi").count()
            broken |= {"ids_in_log": taken} if taken else {}
        if broken:
            raise ValueError(f"log batch refused: {broken}")
        batch.write.mode("append").option("compression", "zstd").parquet(log_dir)
        return written
    finally:
        batch.unpersist()


def constraint_violations(log: DataFrame) -> dict[str, int]:
    """Rows breaking the log's constraints: a NULL in a required column, or an
    id used more than once.  One aggregation pass plus one grouped count."""
    nulls = log.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in REQUIRED]).first()
    repeated = (log.where(F.col("log_id").isNotNull()).groupBy("log_id").count()
                .where(F.col("count") > 1).count())
    out = {f"null_{c}": int(nulls[c]) for c in REQUIRED}
    out["repeated_ids"] = int(repeated)
    return out


def log_messages(spark: SparkSession, log_dir: str,
                 messages: list[tuple[str, str | None, str | None]]) -> int:
    """Append a few (type, message, location) messages given by the caller.

    They are validated and normalised here, without a Spark job, and written in
    one append after the current maximum id.  Returns the rows appended.
    """
    rows = []
    for log_type, message, location in messages:
        level = log_type.upper() if log_type is not None else None
        if level not in LEVELS:
            raise ValueError(f"log level {log_type!r} is not INFO or ERROR")
        rows.append((level, "empty" if message is None else message,
                     None if location is None else location.lower(), level == "ERROR"))
    start = read_log(spark, log_dir).agg(F.max("log_id")).first()[0] or 0
    batch = spark.createDataFrame(
        [(start + i + 1, *r) for i, r in enumerate(rows)],
        "log_id bigint, log_type string, log_msg string, log_location string, is_error boolean")
    batch.select(
        "log_id", F.current_timestamp().alias("log_timestamp"), "log_type", "log_msg",
        "log_location", "is_error", F.current_user().alias("log_user"),
    ).coalesce(1).write.mode("append").option("compression", "zstd").parquet(log_dir)
    return len(rows)


def log_message(spark: SparkSession, log_dir: str, log_type: str, message: str | None,
                location: str | None) -> None:
    """Append a single message."""
    log_messages(spark, log_dir, [(log_type, message, location)])


def store_messages(stores: DataFrame) -> DataFrame:
    """A batch of messages about the store list: one per store, an error when
    the store has no name."""
    return stores.select(
        F.when(F.col("plant_txt").isNotNull(), F.lit("info")).otherwise(F.lit("Error")).alias("log_type"),
        F.col("plant_txt").alias("log_msg"),
        F.col("plant").alias("log_location"),
    )


def run_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log one message per store of ``source_dir`` into a new log and return it."""
    log_dir = f"{run_folder(spark, 'audit_log')}/logs"
    append_log(spark, store_messages(read_table(spark, source_dir, "stores")), log_dir)
    return read_log(spark, log_dir)
