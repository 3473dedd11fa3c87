"""Setting up a warehouse from its sources, and comparing builds of a report.

* ``first_load`` reads the lookups from delimited files, appends a date range of the
  facts, builds the store report on the stored tables and publishes it.
* ``archive_build`` keeps a build of a report beside later ones, and ``compare_builds``
  explains what changed between any two, store by store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.jobs.loads import load_full, load_range, read_stored, replace_range
from tillroll.jobs.mart import SERVING, build_report, publish_report, read_report
from tillroll.operators import storage
from tillroll.plans.report import DEFAULT_END, DEFAULT_START
from tillroll.session import run_folder
from tillroll.sources.files import read_delimited, write_delimited
from tillroll.sources.tables import read_retail

#: Report columns that add up, and so have a meaningful difference; the others are ratios.
AMOUNTS = ("revenue", "discount", "revenue_no_discounts", "goods_sold", "bills_num", "traffic", "goods_with_promo")


def load_lookup_file(spark: SparkSession, path: str, store_root: str, table: str) -> int:
    """Replace a stored lookup with the rows of a delimited file; returns the rows stored.

    A row that doesn't fit the table fails the load, and the table keeps its old rows.
    """
    rows = read_delimited(spark, path, schemas.TABLES[table], multiline=True)
    return load_full(spark, rows, f"{store_root}/{table}", table)


def first_load(spark: SparkSession, lookup_files: dict[str, str], facts: dict[str, DataFrame], store_root: str,
               start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END) -> dict[str, int]:
    """Fill the tables under ``store_root`` and publish their first report.

    ``lookup_files`` names a delimited file, or a folder of them, for each lookup.  Of
    ``facts``, the rows dated in [start, end] are appended.  The report reads only the
    stored tables, so it knows nothing dated outside the period.  Returns the rows loaded
    per table, and under the report's name the number of its rows.
    """
    loaded = {table: load_lookup_file(spark, lookup_files[table], store_root, table) for table in schemas.LOOKUPS}
    for table in schemas.FACT_DATE_COLUMNS:
        loaded[table] = load_range(spark, facts[table], f"{store_root}/{table}", table, start, end)
    stored = {table: read_stored(spark, f"{store_root}/{table}", table) for table in schemas.TABLES}
    name, rows = build_report(spark, stored, start, end, f"{store_root}/reports", f"{store_root}/logs")
    publish_report(spark, read_report(spark, f"{store_root}/reports", name), f"{store_root}/serving")
    return loaded | {name: rows}


def archive_build(spark: SparkSession, reports_root: str, name: str, build: str) -> DataFrame:
    """Keep the current rows of report ``name`` as ``build``, and return them as stored.

    Builds are partitions of a plain Parquet table beside the reports; rebuilding the
    report leaves them as they are.
    """
    path = f"{reports_root}/builds/{name}/build={build}"
    read_report(spark, reports_root, name).write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(schemas.REPORT).parquet(path)


def compare_builds(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per (plant, plant_txt) in either build of a report.

    ``status`` is ``added``, ``removed``, ``changed`` (an amount differs; NULL equals only
    NULL) or ``unchanged``.  Each column has its value before and after, and each amount
    the difference, for which NULL counts as 0.  NULL names match.
    """
    b, a = before.withColumn("there", F.lit(True)).alias("b"), after.withColumn("there", F.lit(True)).alias("a")
    same = F.col("b.plant").eqNullSafe(F.col("a.plant")) & F.col("b.plant_txt").eqNullSafe(F.col("a.plant_txt"))
    differs = F.lit(False)
    for name in AMOUNTS:
        differs = differs | ~F.col(f"b.{name}").eqNullSafe(F.col(f"a.{name}"))
    status = (F.when(F.col("b.there").isNull(), "added").when(F.col("a.there").isNull(), "removed")
              .when(differs, "changed").otherwise("unchanged"))
    values = []
    for field in schemas.REPORT.fields[2:]:
        old, new = F.col(f"b.{field.name}"), F.col(f"a.{field.name}")
        values += [old.alias(f"{field.name}_before"), new.alias(f"{field.name}_after")]
        if field.name in AMOUNTS:
            kind = "bigint" if field.dataType.typeName() == "integer" else field.dataType.simpleString()
            change = F.coalesce(new, F.lit(0)).cast(kind) - F.coalesce(old, F.lit(0)).cast(kind)
            values.append(change.cast(kind).alias(f"{field.name}_change"))
    return b.join(a, same, "full").select(
        F.coalesce("b.plant", "a.plant").alias("plant"), F.coalesce("b.plant_txt", "a.plant_txt").alias("plant_txt"),
        status.alias("status"), *values)


# Runners over a folder of source tables, each in a fresh folder of its own.

def run_warehouse_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the lookups as delimited files, load everything from there and from the
    facts of the default window, and return the published report."""
    root = run_folder(spark, "warehouse_first_load")
    sources = read_retail(spark, source_dir)
    files = {table: f"{root}/files/{table}" for table in schemas.LOOKUPS}
    for table, path in files.items():
        write_delimited(sources[table], path)
    first_load(spark, files, sources, f"{root}/store")
    return storage.read_current(spark, f"{root}/store/serving", SERVING)


def run_report_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The default window's report after two monthly appends that share a day, compared
    with the report after replacing the same range."""
    root = run_folder(spark, "report_reconciliation")
    sources = read_retail(spark, source_dir)
    middle, last = dt.date(2021, 2, 1), dt.date(2021, 3, 1)

    def build(label: str) -> DataFrame:
        stored = {t: read_stored(spark, f"{root}/{t}", t) for t in schemas.FACT_DATE_COLUMNS}
        name, _ = build_report(spark, sources | stored, DEFAULT_START, DEFAULT_END, f"{root}/reports", f"{root}/logs")
        return archive_build(spark, f"{root}/reports", name, label)

    for start, end in ((DEFAULT_START, middle), (middle, last)):
        for table in schemas.FACT_DATE_COLUMNS:
            load_range(spark, sources[table], f"{root}/{table}", table, start, end)
    before = build("appended")
    replace_range(spark, sources, root, DEFAULT_START, last)
    return compare_builds(before, build("replaced"))
