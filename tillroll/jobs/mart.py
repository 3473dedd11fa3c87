"""Building, publishing and refreshing the store report.

* ``build_report`` rebuilds ``report_<start>_to_<end>`` from the store report and
  logs its start, row count and end.
* ``publish_report`` copies a report to the serving table: money as double,
  stored in store order.
* ``refresh`` is one run of the monthly job: reload the lookups, replace the run
  month's facts and rebuild the cumulative report up to the month's end.
* ``backfill`` runs ``refresh`` for a series of months, recording each finished
  month so that a stopped run resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.dates import last_day_of_month, month_end, parse_run_date, to_compact
from tillroll.jobs.audit import log_message, log_messages
from tillroll.jobs.loads import load_full, read_stored
from tillroll.operators import storage
from tillroll.operators.conform import conform
from tillroll.plans.report import DEFAULT_END, DEFAULT_START, store_report
from tillroll.session import run_folder
from tillroll.sources.tables import read_retail, read_table

# Reports are cumulative from this day (the start of the loaded history).
REPORT_ORIGIN = dt.date(2021, 1, 1)
LOG_LOCATION = "Sales mart calculation"
MONEY_COLUMNS = ("revenue", "discount", "revenue_no_discounts")
BACKFILL_MONTHS = [dt.date(2021, m, 1) for m in range(1, 7)]


def report_name(start: str | dt.date, end: str | dt.date) -> str:
    """``report_<start>_to_<end>`` with both dates as yyyyMMdd."""
    s, e = parse_run_date(start), parse_run_date(end)
    return f"report_{s:%Y%m%d}_to_{e:%Y%m%d}"


def build_report(spark: SparkSession, tables: dict[str, DataFrame], start: str | dt.date,
                 end: str | dt.date, reports_root: str, log_dir: str) -> tuple[str, int]:
    """Rebuild the named report table for [start, end]; returns (name, rows).

    Start after end gives an empty table with the full schema.  The three log
    rows are appended separately, so they remain if the build fails.
    """
    name = report_name(start, end)
    log_message(spark, log_dir, "INFO", "Start f_load_mart", LOG_LOCATION)
    report = store_report(tables, start, end).orderBy(
        F.asc_nulls_last("plant"), F.asc_nulls_last("plant_txt"))
    rows = storage.replace_whole(spark, report, f"{reports_root}/{name}")
    log_messages(spark, log_dir, [("INFO", f"{rows} rows inserted", LOG_LOCATION),
                                  ("INFO", "End f_load_mart", LOG_LOCATION)])
    return name, rows


def read_report(spark: SparkSession, reports_root: str, name: str) -> DataFrame:
    return storage.read_current(spark, f"{reports_root}/{name}", schemas.REPORT)


def serving_copy(report: DataFrame) -> DataFrame:
    """The report with its money as double and rows in store order (NULLs last)."""
    return report.select(*[
        F.col(c).cast("double").alias(c) if c in MONEY_COLUMNS else F.col(c)
        for c in report.columns
    ]).orderBy(F.asc_nulls_last("plant"), F.asc_nulls_last("plant_txt"))


SERVING = T.StructType([
    T.StructField(f.name, T.DoubleType() if f.name in MONEY_COLUMNS else f.dataType, True)
    for f in schemas.REPORT.fields
])


def publish_report(spark: SparkSession, report: DataFrame, serving_dir: str) -> int:
    """Replace the serving table with ``report``, sorted by store; returns its rows.

    The sort is a range partitioning on the store code, so files and the rows
    inside them follow store order.
    """
    return storage.replace_whole(spark, serving_copy(report), serving_dir)


def report_windows(bills_head: DataFrame, origin: dt.date = REPORT_ORIGIN) -> DataFrame:
    """Each distinct receipt day as a run date, with its cumulative report window
    from ``origin`` to the end of the run date's month."""
    runs = bills_head.select(F.col("calday").alias("run_date")).where(F.col("run_date").isNotNull()).distinct()
    start = F.lit(origin)
    end = month_end(F.col("run_date"))
    return runs.select("run_date", start.alias("window_start"), end.alias("window_end"),
                       to_compact(start).alias("start_text"), to_compact(end).alias("end_text"))


def refresh_from(spark: SparkSession, sources: dict[str, DataFrame], store_root: str,
                 run_date: str | dt.date, origin: dt.date = REPORT_ORIGIN) -> tuple[str, int]:
    """One monthly run for the calendar month of ``run_date``.

    ``sources`` holds a DataFrame per table: lookups read from delimited files
    (``sources.files.read_delimited``) and facts from a remote database
    (``sources.files.read_jdbc``) work as well as Parquet.  Lookups are
    reloaded in full; the month's facts replace whatever was stored for that
    month (the month filter reaches the source scan); the report covers
    ``origin`` to the month's end over the stored tables.  Every step replaces
    rather than appends, so a rerun, or a rerun after a stop at any step, leaves
    the same tables.
    """
    run = parse_run_date(run_date)
    first, last = run.replace(day=1), last_day_of_month(run)
    for table in schemas.LOOKUPS:
        load_full(spark, sources[table], f"{store_root}/{table}", table)
    for table, date_col in schemas.FACT_DATE_COLUMNS.items():
        schema = schemas.TABLES[table]
        storage.replace_months(spark, conform(sources[table], schema, table),
                               f"{store_root}/{table}", date_col, first, last, schema)
    stored = {t: read_stored(spark, f"{store_root}/{t}", t) for t in schemas.TABLES}
    return build_report(spark, stored, origin, last, f"{store_root}/reports", f"{store_root}/logs")


def refresh(spark: SparkSession, source_dir: str, store_root: str, run_date: str | dt.date,
            origin: dt.date = REPORT_ORIGIN) -> tuple[str, int]:
    """``refresh_from`` with every source read from the tables under ``source_dir``."""
    return refresh_from(spark, read_retail(spark, source_dir), store_root, run_date, origin)


PROGRESS = T.StructType([
    T.StructField("month", T.DateType(), False),
    T.StructField("report_table", T.StringType(), False),
    T.StructField("finished_at", T.TimestampType(), True),
])


def finished_months(spark: SparkSession, store_root: str) -> set[dt.date]:
    try:
        done = spark.read.schema(PROGRESS).parquet(f"{store_root}/_progress")
        return {r["month"] for r in done.select("month").distinct().collect()}
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return set()
        raise


def backfill(spark: SparkSession, source_dir: str | dict[str, DataFrame], store_root: str,
             months: list[dt.date] = BACKFILL_MONTHS, stop_after: int | None = None) -> list[str]:
    """Run the monthly job for each month in order, skipping finished ones.

    A month is recorded as finished only after its report is committed, so a
    stop anywhere resumes at the first unfinished month.  ``stop_after`` ends
    the run after that many months (to exercise a resume).  ``source_dir`` is a
    folder of tables or a dict of source DataFrames.  Returns the report names
    of all finished months.
    """
    sources = read_retail(spark, source_dir) if isinstance(source_dir, str) else source_dir
    done = finished_months(spark, store_root)
    ran = 0
    for month in months:
        if month in done:
            continue
        if stop_after is not None and ran >= stop_after:
            break
        name, _ = refresh_from(spark, sources, store_root, month)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(month, name, now)], PROGRESS).coalesce(1) \
            .write.mode("append").parquet(f"{store_root}/_progress")
        ran += 1
    finished = finished_months(spark, store_root)
    return [report_name(REPORT_ORIGIN, last_day_of_month(m)) for m in months if m in finished]


def backfill_reports(spark: SparkSession, store_root: str,
                     months: list[dt.date] = BACKFILL_MONTHS) -> DataFrame:
    """The finished months' reports, one block per month keyed by ``report_end``."""
    out = None
    for month in sorted(finished_months(spark, store_root) & set(months)):
        end = last_day_of_month(month)
        block = read_report(spark, f"{store_root}/reports", report_name(REPORT_ORIGIN, end)) \
            .select(F.lit(end).alias("report_end"), *schemas.REPORT_COLUMNS)
        out = block if out is None else out.unionByName(block)
    if out is None:
        fields = [T.StructField("report_end", T.DateType())] + list(schemas.REPORT.fields)
        return spark.createDataFrame([], T.StructType(fields))
    return out


# Runners over a folder of source tables, each in a fresh folder of its own.

def run_build_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the default window's report table and return (report_table, row_count)."""
    root = run_folder(spark, "build_report")
    name, rows = build_report(spark, read_retail(spark, source_dir), DEFAULT_START, DEFAULT_END,
                              f"{root}/reports", f"{root}/logs")
    return spark.createDataFrame([(name, rows)], "report_table string, row_count int")


def run_publish_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the default window's report and return the serving table."""
    serving = f"{run_folder(spark, 'publish_report')}/serving"
    publish_report(spark, store_report(read_retail(spark, source_dir)), serving)
    return storage.read_current(spark, serving, SERVING)


def run_report_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report windows of every receipt day in ``source_dir``."""
    return report_windows(read_table(spark, source_dir, "bills_head"))


def run_monthly_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One monthly run for the month of the default window's end; returns its report."""
    root = run_folder(spark, "monthly_refresh")
    name, _ = refresh(spark, source_dir, root, DEFAULT_END)
    return read_report(spark, f"{root}/reports", name)


def run_monthly_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backfill January to June 2021 and return the six cumulative reports."""
    root = run_folder(spark, "monthly_backfill")
    backfill(spark, source_dir, root)
    return backfill_reports(spark, root)


# Reference SQL (DuckDB) for the report windows.
REPORT_WINDOWS_SQL = f"""
SELECT DISTINCT calday AS run_date, DATE '{REPORT_ORIGIN.isoformat()}' AS window_start,
       last_day(calday) AS window_end, '{REPORT_ORIGIN:%Y%m%d}' AS start_text,
       strftime(last_day(calday), '%Y%m%d') AS end_text
FROM bills_head WHERE calday IS NOT NULL
"""
