"""Stored tables that are replaced atomically, whole or one month at a time.

Plain Parquet has no transactions: an overwrite deletes the old files before the
new ones exist, so a failed load would lose the table.  Here every replacement
writes a new *version* folder and becomes visible only when one commit record
is appended to the table's commit log.  Readers take, for every part (the whole
table, or a month), the newest committed version.  Old versions are never
modified, so a failed or interrupted write leaves the previous contents in
place, and a rerun simply commits identical new versions.

Layout under the table folder::

    v=<n>-<token>/part=<key>/   Parquet files of one part in version n
    _commits/                   Parquet commit log: part, version, token, rows

Each write attempt uses a fresh token, so nothing is ever overwritten or
deleted: a folder left by an interrupted attempt is simply never committed.

A version holding several parts (the months a date range touches) is written
by one job partitioned by part.  Appended rows form parts of their own, named
``<month>+<token>``, until their month is next replaced.

One writer per table at a time is assumed (the jobs run in sequence).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = "all"
#: How many files of different parts a task writes at once; with more parts, it sorts the other rows.
OPEN_FILES, MOST_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", 4
COMMIT_SCHEMA = T.StructType([
    T.StructField("part", T.StringType(), False),
    T.StructField("version", T.LongType(), False),
    T.StructField("token", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), True),
])


def _commits(spark: SparkSession, table_dir: str) -> list:
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(f"{table_dir}/_commits")
        # The log holds a few rows per load, never table data.
        return log.groupBy("part").agg(F.max("version").alias("version"),
                                       F.max_by("token", "version").alias("token"),
                                       F.max_by("rows", "version").alias("rows")).collect()
    except Exception as err:  # an absent log means an empty table
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return []
        raise


def current_parts(spark: SparkSession, table_dir: str) -> dict[str, tuple[str, int]]:
    """Newest committed (folder, rows) of each part, the folder being the
    version's ``<n>-<token>``."""
    return {r["part"]: (f"{r['version']}-{r['token']}", r["rows"]) for r in _commits(spark, table_dir)}


def _version_number(folder: str) -> int:
    return int(folder.split("-", 1)[0])


def new_token() -> str:
    return uuid.uuid4().hex[:12]


def next_version(spark: SparkSession, table_dir: str,
                 parts: dict[str, tuple[str, int]] | None = None) -> int:
    """The version number a new write takes; ``parts`` may pass the commit state
    already read, to save reading the log again."""
    if parts is None:
        parts = current_parts(spark, table_dir)
    return 1 + max((_version_number(v) for v, _ in parts.values()), default=0)


def latest_version(spark: SparkSession, table_dir: str) -> int:
    """The highest committed version number, 0 for a new table."""
    return next_version(spark, table_dir) - 1


def part_path(table_dir: str, folder: str, part: str) -> str:
    """Folder of one part of one version (``folder`` is ``<n>-<token>``)."""
    return f"{table_dir}/v={folder}/part={part}"


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The table as of its last commit; empty with ``schema`` if never written."""
    paths = [part_path(table_dir, v, p) for p, (v, rows) in sorted(current_parts(spark, table_dir).items())
             if rows > 0]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def write_version(df: DataFrame, path: str) -> int:
    """Write one part version and return its row count, observed during the write."""
    from pyspark.sql import Observation

    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
        .option("compression", "zstd").parquet(path)
    return int(seen.get["rows"])


def commit(spark: SparkSession, table_dir: str, entries: list[tuple[str, str, int]]) -> None:
    """Make parts visible: one appended file of (part, version folder, rows)."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = []
    for part, folder, count in entries:
        number, token = folder.split("-", 1)
        rows.append((part, int(number), token, count, now))
    log = spark.createDataFrame(rows, COMMIT_SCHEMA)
    log.coalesce(1).write.mode("append").parquet(f"{table_dir}/_commits")


def replace_whole(spark: SparkSession, df: DataFrame, table_dir: str) -> int:
    """Replace the entire table with ``df``; returns the rows now stored."""
    folder = f"{next_version(spark, table_dir)}-{new_token()}"
    rows = write_version(df, part_path(table_dir, folder, WHOLE))
    commit(spark, table_dir, [(WHOLE, folder, rows)])
    return rows


def month_key(day: dt.date | None) -> str:
    return "null" if day is None else day.replace(day=1).isoformat()


def months_between(start: dt.date, end: dt.date) -> list[dt.date]:
    out, cur = [], start.replace(day=1)
    while cur <= end:
        out.append(cur)
        cur = (cur + dt.timedelta(days=32)).replace(day=1)
    return out


def write_parts(df: DataFrame, table_dir: str, folder: str, part_col: str,
                parts: list[str]) -> dict[str, int]:
    """Write the rows of ``df`` into version folder ``folder``, one subfolder per
    value of ``part_col``, in one job; returns the rows of each part written and of
    each in ``parts``.  The counts come from the new files' footers.

    A task keeps the files of a few parts open, so that its rows needn't be sorted by part.
    """
    path, conf = f"{table_dir}/v={folder}", df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, str(MOST_OPEN_FILES))
    try:
        df.write.mode("errorifexists").partitionBy(part_col).option("compression", "zstd").parquet(path)
    finally:
        conf.set(OPEN_FILES, before)
    written = df.sparkSession.read.schema(df.schema).parquet(path).groupBy(part_col).count().collect()
    return dict.fromkeys(parts, 0) | {r[part_col]: r["count"] for r in written}


def _month_of(date_col: str) -> F.Column:
    return F.trunc(F.col(date_col), "month").cast("string")


def append_months(df: DataFrame, table_dir: str, date_col: str) -> int:
    """Add rows to a table kept by month, beside all it holds; returns the rows added.

    Each append makes parts of its own, named by month and a token, so it rewrites
    nothing and a repeated append stores its rows again.
    """
    spark, token = df.sparkSession, new_token()
    folder = f"{next_version(spark, table_dir)}-{token}"
    part = F.concat(_month_of(date_col), F.lit(f"+{token}"))
    counts = write_parts(df.withColumn("part", part), table_dir, folder, "part", [])
    if counts:
        commit(spark, table_dir, [(key, folder, rows) for key, rows in counts.items()])
    return sum(counts.values())


def replace_months(spark: SparkSession, source: DataFrame, table_dir: str, date_col: str,
                   start: dt.date, end: dt.date, schema: T.StructType) -> dict[str, int]:
    """Replace the rows dated in [start, end] with ``source``'s rows of that range.

    Each month touched by the range gets a new part holding its stored rows
    outside the range plus the source rows inside it.  All of them are written
    by one job (the source is scanned once) and committed together; other
    months are not rewritten.  Returns rows per replaced month.
    """
    if start > end:
        return {}
    current = current_parts(spark, table_dir)
    folder = f"{next_version(spark, table_dir, current)}-{new_token()}"
    d = F.col(date_col)
    in_range = (d >= F.lit(start)) & (d <= F.lit(end))
    keys = [month_key(m) for m in months_between(start, end)]
    rows = source.where(in_range).select(*schema.names)
    # Parts appended to these months are merged into the new ones.
    appended = [k for k in current if "+" in k and k.split("+")[0] in keys and current[k][1] > 0]
    old_paths = [part_path(table_dir, current[k][0], k) for k in [*keys, *appended]
                 if k in current and current[k][1] > 0]
    if old_paths:
        kept = spark.read.schema(schema).parquet(*old_paths).where(~in_range)
        rows = kept.unionByName(rows)
    if len(keys) == 1:  # rows needn't be sorted by part
        counts = {keys[0]: write_version(rows, part_path(table_dir, folder, keys[0]))}
    else:
        counts = write_parts(rows.withColumn("part", _month_of(date_col)), table_dir, folder, "part", keys)
    entries = [(k, folder, counts[k]) for k in keys]
    commit(spark, table_dir, entries + [(k, folder, 0) for k in appended])
    return {k: r for k, _, r in entries}


def replace_part(spark: SparkSession, df: DataFrame, table_dir: str, part: str) -> int:
    """Replace one part (for example one month) of a table; returns its rows."""
    folder = f"{next_version(spark, table_dir)}-{new_token()}"
    rows = write_version(df, part_path(table_dir, folder, part))
    commit(spark, table_dir, [(part, folder, rows)])
    return rows


def replace_parts(spark: SparkSession, df: DataFrame, table_dir: str, parts: list[str]) -> None:
    """Replace several parts by one job; column ``part`` of ``df`` names the part of a row."""
    folder = f"{next_version(spark, table_dir)}-{new_token()}"
    counts = write_parts(df, table_dir, folder, "part", parts)
    commit(spark, table_dir, [(key, folder, counts[key]) for key in parts])


def read_parts(spark: SparkSession, table_dir: str, schema: T.StructType,
               keep=lambda part: True) -> DataFrame:
    """The newest committed version of the parts whose key ``keep`` accepts."""
    paths = [part_path(table_dir, v, p) for p, (v, rows) in sorted(current_parts(spark, table_dir).items())
             if rows > 0 and keep(p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
