"""Sales at every level of detail, and products by their part in revenue.

* ``sales_cube`` has sales by month, store and product with every subtotal.
* ``assortment_abc`` puts each product into class A, B or C.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.dates import month_start
from tillroll.functions.money import gross, safe_ratio
from tillroll.operators.mart import store_lines
from tillroll.sources.tables import deal, read_retail, read_table, tasks_for

DIMENSIONS = ("month_start", "plant", "material")
FLAGS = ("all_months", "all_stores", "all_materials")
#: Share of revenue earned by better products up to which a product is in class A, and in B.
CLASS_LIMITS = (0.8, 0.95)

# Orders of the dimensions such that every set of them is the start of one.
_ORDERS = (("material", "month_start", "plant"), ("month_start", "plant", "material"), ("plant", "material", "month_start"))


def _first_of_receipt(rows: DataFrame) -> DataFrame:
    """Marks, for each set of dimensions, one row for every value that a receipt has there.

    Adding the marks counts distinct receipts, and marks can be added at any level.  Rows
    are partitioned by receipt once and sorted once per order, in which a new value shows
    as a change from the row before.
    """
    for order in _ORDERS:
        window = Window.partitionBy("billnum").orderBy(*order)
        new, marks = F.row_number().over(window) == 1, {}
        for size in range(3):
            if size:
                new = new | ~F.col(order[size - 1]).eqNullSafe(F.lag(order[size - 1]).over(window))
            marks[_mark(order[:size])] = new.cast("int")
        rows = rows.withColumns({name: mark for name, mark in marks.items() if name not in rows.columns})
    return rows.withColumn(_mark(DIMENSIONS), F.lit(1))


def _mark(dimensions: tuple[str, ...]) -> str:
    return "_".join(["first", *(d for d in DIMENSIONS if d in dimensions)])


def sales_cube(t: dict[str, DataFrame]) -> DataFrame:
    """Revenue, units and distinct receipts for every combination of values at each of the
    eight levels between (month, store, product) and the grand total.

    A dimension that a row totals over is NULL and its flag true; a NULL month or product
    in the data is a group of its own, with the flag false.  Lines are summed per
    combination first, so the levels are built from that small table, and the grand total
    from partial sums.
    """
    lines = store_lines(t["bills_item"], t["bills_head"], t["stores"])
    per_receipt = lines.groupBy("billnum", month_start(F.col("calday")).alias("month_start"), "plant", "material").agg(
        F.sum(F.col("gross") * F.col("weight")).cast("decimal(38,2)").alias("revenue"),
        F.sum(F.col("qty") * F.col("weight")).alias("units"))
    levels = [level for size in range(4) for level in combinations(DIMENSIONS, size)]
    detail = deal(_first_of_receipt(per_receipt), tasks_for(t["bills_item"]), "plant", "material").groupBy(*DIMENSIONS).agg(
        F.sum("revenue").alias("revenue"), F.sum("units").alias("units"), *(F.sum(_mark(v)).alias(_mark(v)) for v in levels))
    totals = detail.cube(*DIMENSIONS).agg(
        *(F.grouping(d).cast("boolean").alias(flag) for d, flag in zip(DIMENSIONS, FLAGS)),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"), F.sum("units").cast("bigint").alias("units"),
        *(F.sum(_mark(v)).alias(_mark(v)) for v in levels))
    receipts = F.coalesce(*(
        F.when(F.array(*(~F.col(f) for f in FLAGS)) == F.array(*(F.lit(d in level) for d in DIMENSIONS)), F.col(_mark(level)))
        for level in levels))
    return totals.select(*DIMENSIONS, *FLAGS, "revenue", "units", receipts.cast("bigint").alias("receipts"))


def assortment_abc(bills_item: DataFrame) -> DataFrame:
    """Each product's gross sales, the share of revenue that better products earn, and its class.

    Revenue is the sum of all positive gross sales.  A product without positive sales is in
    class C, and equal products share a class.  Running totals are taken within buckets of
    similar sales (same magnitude and first three digits) and over the buckets' sums, of
    which there are a few ten thousand at most, whatever the number of products.
    """
    products = bills_item.where(F.col("material").isNotNull()).groupBy("material").agg(
        F.coalesce(F.sum(gross()), F.lit(0)).cast("decimal(38,2)").alias("gross"))
    positive = F.greatest(F.col("gross"), F.lit(0).cast("decimal(38,2)"))
    digits = (F.col("positive") * 100).cast("decimal(38,0)").cast("string")
    values = (products.groupBy(positive.alias("positive")).agg(F.sum(positive).alias("sum"))
              .select("positive", "sum", F.length(digits).alias("size"), F.rpad(F.substring(digits, 1, 3), 3, "0").alias("lead")))
    better = Window.orderBy(F.desc("size"), F.desc("lead")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = values.groupBy("size", "lead").agg(F.sum("sum").alias("sum")).select(
        "size", "lead", F.coalesce(F.sum("sum").over(better), F.lit(0)).alias("above"),
        F.sum("sum").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("size", "lead").orderBy(F.desc("positive")).rowsBetween(Window.unboundedPreceding, -1)
    before = (values.withColumn("near", F.coalesce(F.sum("sum").over(inside), F.lit(0))).join(buckets.drop("sum"), ["size", "lead"])
              .select("positive", safe_ratio(F.col("above") + F.col("near"), F.col("total")).alias("share_before")))
    share = F.col("share_before")
    grade = F.when(F.col("gross") <= 0, "C").when(share < CLASS_LIMITS[0], "A").when(share < CLASS_LIMITS[1], "B").otherwise("C")
    return products.withColumn("positive", positive).join(before, "positive").select(
        "material", "gross", "share_before", grade.alias("abc_class"))


def run_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales cube over all dates.  Reads ``source_dir``."""
    return sales_cube(read_retail(spark, source_dir))


def run_assortment_abc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classes of all products over all dates.  Reads ``source_dir``."""
    return assortment_abc(read_table(spark, source_dir, "bills_item"))


# Reference SQL (DuckDB).
SALES_CUBE_SQL = """
WITH lines AS (
  SELECT date_trunc('month', i.calday)::DATE AS month_start, rtrim(s.plant, ' ') AS plant, i.material, i.billnum,
         i.netval + i.tax AS gross, i.qty
  FROM bills_item i JOIN bills_head h ON i.billnum = h.billnum JOIN stores s ON rtrim(s.plant, ' ') = rtrim(h.plant, ' '))
SELECT month_start, plant, material, grouping(month_start) = 1 AS all_months, grouping(plant) = 1 AS all_stores,
       grouping(material) = 1 AS all_materials, CAST(sum(gross) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(qty) AS BIGINT) AS units, count(DISTINCT billnum) AS receipts
FROM lines GROUP BY CUBE (month_start, plant, material)
"""
ASSORTMENT_ABC_SQL = """
WITH products AS (
  SELECT material, CAST(coalesce(sum(netval + tax), 0) AS DECIMAL(38,2)) AS gross
  FROM bills_item WHERE material IS NOT NULL GROUP BY material),
shares AS (
  SELECT material, gross,
         CAST(coalesce(sum(greatest(gross, 0)) OVER (ORDER BY gross DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS DOUBLE)
           / nullif(CAST(sum(greatest(gross, 0)) OVER () AS DOUBLE), 0) AS share_before
  FROM products)
SELECT material, gross, share_before,
       CASE WHEN gross <= 0 THEN 'C' WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares
"""
