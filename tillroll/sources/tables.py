"""Read the stored retail tables with their declared schemas."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas

# Lookups larger than this are joined with a shuffle instead of being broadcast.
# A row of stores or promos is well under 200 bytes, so the bound keeps a
# broadcast below about 100 MB.
BROADCAST_ROW_LIMIT = 500_000


def path_exists(path: str) -> bool:
    """Whether a file or folder exists in the store that Spark reads it from."""
    spark = SparkSession.active()
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``, or a
    folder ``<root>/<name>`` when no such file exists."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if path_exists(candidate) else f"{root.rstrip('/')}/{name}"


def source_path(root: str, name: str) -> str:
    """Location of a load's source: ``<root>/<name>.csv`` where there is one, else
    the table's Parquet."""
    delimited = f"{root.rstrip('/')}/{name}.csv"
    return delimited if path_exists(delimited) else table_path(root, name)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root`` with its declared schema, values as stored."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


# Outcome of the size check per checked frame, kept while the frame lives.
_SMALL: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def is_small(df: DataFrame, limit: int | None = None) -> bool:
    """Whether ``df`` has at most ``limit`` rows (default BROADCAST_ROW_LIMIT);
    counted once per frame and limit.

    The count stops after ``limit + 1`` rows, and for a stored lookup it is
    answered from Parquet footers.
    """
    limit = BROADCAST_ROW_LIMIT if limit is None else limit
    known = _SMALL.get(df, {})
    if limit not in known:
        known[limit] = df.limit(limit + 1).count() <= limit
        _SMALL[df] = known
    return known[limit]


def bounded_broadcast(df: DataFrame, within: DataFrame | None = None,
                      limit: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven to be small.

    ``within`` names a frame that ``df`` is derived from and is no larger than
    (a lookup table it filters or groups); its checked size then bounds ``df``
    and the check is shared by every query over that table.  Above the limit
    the frame is returned unchanged and Spark plans a shuffle join.
    """
    if is_small(within if within is not None else df, limit):
        return F.broadcast(df)
    return df


# Rows that one task of a large join sorts or groups.  Spark joins small shuffles into as
# many partitions as there are cores, whose rows take many times their shuffled size in memory.
ROWS_PER_TASK = 250_000
# Tables for fewer tasks than these are small, and Spark plans their joins.
FEWEST_TASKS = 8

_TASKS: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def tasks_for(df: DataFrame) -> int | None:
    """How many tasks share the rows of ``df`` in a join, or None for a small table.

    Counted once per frame; for a stored table the answer comes from Parquet footers.
    """
    known = _TASKS.setdefault(df, {})
    if ROWS_PER_TASK not in known:
        tasks = -(-df.count() // ROWS_PER_TASK)
        known[ROWS_PER_TASK] = tasks if tasks >= FEWEST_TASKS else None
    return known[ROWS_PER_TASK]


def deal(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``df`` partitioned by ``keys`` over ``tasks`` partitions, or as it is for None.

    Frames dealt alike meet on these keys, or on more, without another shuffle, and
    groups that contain the keys are already together.
    """
    return df if tasks is None else df.repartition(tasks, *keys)


def read_retail(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All seven retail tables under ``root``, keyed by table name."""
    return {name: read_table(spark, root, name) for name in schemas.TABLES}
