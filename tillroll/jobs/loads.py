"""Loading the warehouse: full reloads of lookups, appended date ranges of facts,
restart-safe replacement of a date range, and a preview of a source.

* ``load_full`` replaces a lookup with its source, atomically (a new version is
  committed only after it is completely written).
* ``load_range`` appends the source rows of a date range and nothing else:
  running it twice stores those rows twice.
* ``replace_range`` replaces the stored rows of a date range month by month, so
  reruns never duplicate and other months are not rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.dates import parse_run_date
from tillroll.operators import storage
from tillroll.operators.conform import conform
from tillroll.plans.report import DEFAULT_END, DEFAULT_START
from tillroll.session import run_folder
from tillroll.sources.files import read_source
from tillroll.sources.tables import read_table, source_path

PREVIEW_ROWS = 10


def load_full(spark: SparkSession, source: DataFrame, table_dir: str, table: str) -> int:
    """Replace the stored lookup ``table`` with ``source``; returns the rows stored.

    A too-wide or ill-typed value fails the write before the commit, leaving
    the previous contents as they were.
    """
    schema = schemas.TABLES[table]
    return storage.replace_whole(spark, conform(source, schema, table), table_dir)


def read_stored(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    """The stored table as of its last commit."""
    return storage.read_current(spark, table_dir, schemas.TABLES[table])


def _date_range(df: DataFrame, date_col: str, start: dt.date, end: dt.date) -> DataFrame:
    d = F.col(date_col)
    return df.where((d >= F.lit(start)) & (d <= F.lit(end)))


def load_range(spark: SparkSession, source: DataFrame, table_dir: str, table: str,
               start: str | dt.date, end: str | dt.date) -> int:
    """Append the source rows dated in [start, end] to the stored ``table``.

    Dates may be given as ``yyyyMMdd`` or ``yyyy-MM-dd``; both ends are included
    and NULL dates never load.  The date filter is applied to the source scan
    (Parquet pushdown, or the JDBC WHERE clause).  Returns the rows added; readers
    of the stored table, such as the store report, see them at once.
    """
    schema = schemas.TABLES[table]
    start, end = parse_run_date(start), parse_run_date(end)
    rows = _date_range(conform(source, schema, table), schemas.FACT_DATE_COLUMNS[table], start, end)
    return storage.append_months(rows, table_dir, schemas.FACT_DATE_COLUMNS[table])


def replace_range(spark: SparkSession, sources: dict[str, DataFrame], store_root: str,
                  start: str | dt.date, end: str | dt.date) -> dict[str, int]:
    """Replace [start, end] of each fact table with its source rows of that range.

    Each fact table is stored month by month; only the months the range touches
    get new versions.  Returns the rows loaded per table.
    """
    start, end = parse_run_date(start), parse_run_date(end)
    loaded = {}
    for table, date_col in schemas.FACT_DATE_COLUMNS.items():
        schema = schemas.TABLES[table]
        fresh = conform(sources[table], schema, table)
        storage.replace_months(spark, fresh, f"{store_root}/{table}", date_col, start, end, schema)
        loaded[table] = _date_range(read_stored(spark, f"{store_root}/{table}", table),
                                    date_col, start, end)
    return {t: df.count() for t, df in loaded.items()}


def range_summary(spark: SparkSession, store_root: str, start: dt.date, end: dt.date) -> DataFrame:
    """Per fact table: stored rows dated in [start, end] and all stored rows."""
    parts = []
    for table, date_col in schemas.FACT_DATE_COLUMNS.items():
        stored = read_stored(spark, f"{store_root}/{table}", table)
        d = F.col(date_col)
        parts.append(stored.agg(
            F.count(F.when((d >= F.lit(start)) & (d <= F.lit(end)), F.lit(1))).alias("rows_in_range"),
            F.count(F.lit(1)).alias("rows_total"),
        ).select(F.lit(table).alias("table_name"), "rows_in_range", "rows_total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_preview(source: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``rows`` unchanged rows of a source, to check shape and types."""
    return source.limit(rows)


# Runners over a folder of source tables.  Each writes into a fresh folder of
# its own under the session's checkpoint directory and returns what it stored.

def _load_full_runner(table: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        target = f"{run_folder(spark, f'load_full_{table}')}/{table}"
        load_full(spark, read_source(spark, source_path(source_dir, table), schemas.TABLES[table]), target, table)
        return read_stored(spark, target, table)
    run.__name__ = f"run_load_full_{table}"
    run.__doc__ = f"Fully reload the {table} lookup from ``source_dir`` and return it."
    return run


def _load_range_runner(table: str):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        target = f"{run_folder(spark, f'load_range_{table}')}/{table}"
        load_range(spark, read_table(spark, source_dir, table), target, table,
                   DEFAULT_START.strftime("%Y%m%d"), DEFAULT_END.isoformat())
        return read_stored(spark, target, table)
    run.__name__ = f"run_load_range_{table}"
    run.__doc__ = f"Append the default window of {table} from ``source_dir`` and return it."
    return run


run_load_full_stores = _load_full_runner("stores")
run_load_full_coupons = _load_full_runner("coupons")
run_load_full_promos = _load_full_runner("promos")
run_load_full_promo_types = _load_full_runner("promo_types")
run_load_range_traffic = _load_range_runner("traffic")
run_load_range_bills_head = _load_range_runner("bills_head")
run_load_range_bills_item = _load_range_runner("bills_item")


def run_replace_range_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the default window of the three fact tables and summarise them."""
    root = run_folder(spark, "replace_range_facts")
    sources = {t: read_table(spark, source_dir, t) for t in schemas.FACT_DATE_COLUMNS}
    replace_range(spark, sources, root, DEFAULT_START, DEFAULT_END)
    return range_summary(spark, root, DEFAULT_START, DEFAULT_END)


def run_source_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten rows of the footfall source."""
    return source_preview(read_table(spark, source_dir, "traffic"))


# Reference SQL (DuckDB) for the registered runs: the stored tables after the load.
def _trimmed(table: str) -> str:
    return ", ".join(f"rtrim({f.name}) AS {f.name}" if f.metadata.get("width") else f.name
                     for f in schemas.TABLES[table].fields)


def _in_window(table: str) -> str:
    return (f"SELECT {_trimmed(table)} FROM {table} WHERE {schemas.FACT_DATE_COLUMNS[table]} "
            f"BETWEEN DATE '{DEFAULT_START.isoformat()}' AND DATE '{DEFAULT_END.isoformat()}'")


LOAD_FULL_STORES_SQL = f"SELECT {_trimmed('stores')} FROM stores"
LOAD_FULL_COUPONS_SQL = f"SELECT {_trimmed('coupons')} FROM coupons"
LOAD_FULL_PROMOS_SQL = f"SELECT {_trimmed('promos')} FROM promos"
LOAD_FULL_PROMO_TYPES_SQL = f"SELECT {_trimmed('promo_types')} FROM promo_types"
LOAD_RANGE_TRAFFIC_SQL = _in_window("traffic")
LOAD_RANGE_BILLS_HEAD_SQL = _in_window("bills_head")
LOAD_RANGE_BILLS_ITEM_SQL = _in_window("bills_item")
REPLACE_RANGE_FACTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_in_range, count(*) AS rows_total FROM ({_in_window(t)})"
    for t in schemas.FACT_DATE_COLUMNS)
