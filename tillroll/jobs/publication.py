"""Publishing a month's store report only if its facts arrived whole and once.

The store report itself can't tell: a missing day lowers its sums and a day delivered twice
raises them.  So each day of each fact is checked before anything is stored.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.dates import last_day_of_month
from tillroll.functions.text import rtrim_blanks
from tillroll.jobs.loads import replace_range
from tillroll.jobs.mart import build_report, publish_report, read_report
from tillroll.operators import storage

FAULTY_DAYS = T.StructType([
    T.StructField("fact", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("fault", T.StringType()),
])


@dataclasses.dataclass(frozen=True)
class Publication:
    """The outcome for one month; ``stores`` and ``revenue`` are None if it was held back."""

    month_start: dt.date
    missing_days: int
    doubled_days: int
    published: bool
    stores: int | None = None
    revenue: Decimal | None = None


def faulty_days(facts: dict[str, DataFrame], start: dt.date, end: dt.date) -> DataFrame:
    """The days in [start, end] on which a fact is ``missing`` or ``doubled``.

    A day is doubled if every row of it occurs at least twice, trailing blanks ignored;
    single repeated rows are usual and no fault.
    """
    calendar = facts["traffic"].sparkSession.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    found = []
    for fact, date_column in schemas.FACT_DATE_COLUMNS.items():
        columns = [rtrim_blanks(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
                   for f in schemas.TABLES[fact].fields]
        rows = facts[fact].where(F.col(date_column).between(F.lit(start), F.lit(end))).select(*columns)
        fewest = (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
                  .groupBy(F.col(date_column).alias("day")).agg(F.min("copies").alias("copies")))
        fault = F.when(F.col("copies").isNull(), "missing").when(F.col("copies") > 1, "doubled")
        found.append(calendar.join(fewest, "day", "left").select(F.lit(fact).alias("fact"), "day", fault.alias("fault"))
                     .where(F.col("fault").isNotNull()))
    return reduce(DataFrame.unionByName, found)


def publish_month(spark: SparkSession, sources: dict[str, DataFrame], store_root: str, month: dt.date) -> Publication:
    """Check the facts of ``month``'s calendar month, and store and publish them if no day
    is missing or doubled.

    The faulty days are written either way, in place of those found earlier for the month.
    A month that is held back changes neither the stored facts nor any published report.
    """
    start, end = month.replace(day=1), last_day_of_month(month)
    faults_dir, part = f"{store_root}/faulty_days", start.isoformat()
    storage.replace_part(spark, faulty_days(sources, start, end), faults_dir, part)
    faults = dict(storage.read_parts(spark, faults_dir, FAULTY_DAYS, part.__eq__).groupBy("fault").count().collect())
    if faults:
        return Publication(start, faults.get("missing", 0), faults.get("doubled", 0), False)
    delivery = dict(sources)
    for fact, date_column in schemas.FACT_DATE_COLUMNS.items():
        delivery[fact] = sources[fact].where(F.col(date_column).between(F.lit(start), F.lit(end)))
    replace_range(spark, delivery, store_root, start, end)
    name, _ = build_report(spark, delivery, start, end, f"{store_root}/reports", f"{store_root}/logs")
    report = read_report(spark, f"{store_root}/reports", name)
    stores = publish_report(spark, report, f"{store_root}/serving/{name}")
    return Publication(start, 0, 0, True, stores, report.agg(F.sum("revenue")).first()[0])
