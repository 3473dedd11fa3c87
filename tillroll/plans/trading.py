"""How stores trade: at which prices, and with which products on the shelf.

* ``price_realization`` compares what a store earned with the chain's regular prices.
* ``stockout_risk`` finds products that a store used to sell and that have fallen silent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions.dates import month_start
from tillroll.operators.mart import receipt_plants, store_lines, store_plants
from tillroll.sources.tables import bounded_broadcast, read_retail


def regular_prices(lines: DataFrame) -> DataFrame:
    """The median unit price of each product and month, over lines of all stores.

    Each line counts ``weight`` times whatever its quantity; of two middle prices the
    larger is taken.  Lines are counted per distinct price first, so a product that sells
    everywhere is ranked over its prices and not over its lines.
    """
    product = Window.partitionBy("material", "month_start")
    priced = lines.groupBy("material", "month_start", "price").agg(F.sum("weight").alias("n"))
    up_to = F.sum("n").over(product.orderBy("price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (priced.withColumn("up_to", up_to).withColumn("n", F.sum("n").over(product))
            .where(F.col("up_to") * 2 > F.col("n"))
            .groupBy("material", "month_start").agg(F.min("price").alias("regular_price")))


def price_realization(t: dict[str, DataFrame]) -> DataFrame:
    """Per store and month: revenue, the value of the same units at regular prices, and
    their ratio, where 1 means full prices.

    Only lines with a day, a product, and units and value above 0 count.
    """
    lines = (store_lines(t["bills_item"].where((F.col("qty") > 0) & F.col("calday").isNotNull()
                                               & F.col("material").isNotNull()), t["bills_head"], t["stores"],
                          within=t["bills_item"])
             .where(F.col("gross") > 0)
             # Whole cents divide to the same double for equal prices, whatever the quantity.
             .select("plant", "material", month_start(F.col("calday")).alias("month_start"), "qty", "gross", "weight",
                     ((F.col("gross") * 100).cast("double") / F.col("qty")).alias("price")))
    sold = lines.groupBy("plant", "material", "month_start").agg(
        F.sum(F.col("gross") * F.col("weight")).alias("revenue"), F.sum(F.col("qty") * F.col("weight")).alias("units"))
    valued = sold.join(regular_prices(lines), ["material", "month_start"]).groupBy("plant", "month_start").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        (F.sum(F.col("units") * F.col("regular_price")) / 100).alias("regular_value"))
    return valued.select("plant", "month_start", "revenue", "regular_value",
                         (F.col("revenue").cast("double") / F.col("regular_value")).alias("price_level"))


def stockout_risk(t: dict[str, DataFrame]) -> DataFrame:
    """Per store and product ever sold there: how long it has been silent, how likely such
    a silence is by chance, and the units missed meanwhile at its earlier rate.

    Time is counted in the store's trading days, those with any sale.  Repeated rows in any
    table count once.  ``chance`` is 1 for a product sold on the last trading day, and
    ``missed_units`` 0.
    """
    known = bounded_broadcast(store_plants(t["stores"]).select("plant"), within=t["stores"])
    receipts = receipt_plants(t["bills_head"]).join(known, "plant", "left_semi").select("billnum", "plant")
    # Equal lines share their receipt, so one partitioning serves both steps.
    lines = (t["bills_item"].where((F.col("qty") > 0) & F.col("calday").isNotNull() & F.col("material").isNotNull()
                                   & F.col("billnum").isNotNull()).repartition("billnum").dropDuplicates())
    daily = lines.join(receipts, "billnum").groupBy("plant", "material", "calday").agg(F.sum("qty").alias("units"))
    store = Window.partitionBy("plant")
    days = (daily.select("plant", "calday").distinct()
            .withColumn("day_number", F.row_number().over(store.orderBy("calday")))
            .withColumn("trading_days", F.count(F.lit(1)).over(store))
            .withColumnRenamed("calday", "last_sale"))
    products = daily.groupBy("plant", "material").agg(
        F.max("calday").alias("last_sale"), F.count(F.lit(1)).alias("sale_days"), F.sum("units").alias("units"))
    silent = F.col("trading_days") - F.col("day_number")
    return products.join(days, ["plant", "last_sale"]).select(
        "plant", "material", "last_sale", "sale_days", silent.cast("bigint").alias("silent_days"),
        F.pow(1 - F.col("sale_days") / F.col("trading_days"), silent).alias("chance"),
        (F.col("units") / F.col("day_number") * silent).alias("missed_units"))


def run_price_realization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price level of every store and month.  Reads ``source_dir``."""
    return price_realization(read_retail(spark, source_dir))


def run_stockout_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silence of every product in every store.  Reads ``source_dir``."""
    return stockout_risk(read_retail(spark, source_dir))


# Reference SQL (DuckDB).
PRICE_REALIZATION_SQL = """
WITH l AS (
  SELECT rtrim(h.plant) AS plant, i.material, date_trunc('month', i.calday)::DATE AS month_start, i.qty,
         i.netval + i.tax AS gross, ((i.netval + i.tax) * 100)::DOUBLE / i.qty AS price
  FROM bills_item i JOIN bills_head h USING (billnum) JOIN stores s ON rtrim(s.plant) = rtrim(h.plant)
  WHERE i.qty > 0 AND i.netval + i.tax > 0 AND i.calday IS NOT NULL AND i.material IS NOT NULL),
p AS (SELECT material, month_start, list_sort(list(price))[count(*) // 2 + 1] / 100 AS regular FROM l GROUP BY ALL)
SELECT plant, month_start, sum(gross)::DECIMAL(38,2) AS revenue, sum(qty * regular) AS regular_value,
       sum(gross)::DOUBLE / sum(qty * regular) AS price_level
FROM l JOIN p USING (material, month_start) GROUP BY plant, month_start
"""

STOCKOUT_RISK_SQL = """
WITH l AS (
  SELECT r.plant, i.* FROM (SELECT DISTINCT * FROM bills_item WHERE qty > 0 AND calday IS NOT NULL AND material IS NOT NULL) i
  JOIN (SELECT DISTINCT billnum, rtrim(plant) AS plant FROM bills_head
        WHERE rtrim(plant) IN (SELECT rtrim(plant) FROM stores WHERE plant IS NOT NULL)) r USING (billnum)),
d AS (SELECT DISTINCT plant, calday FROM l),
p AS (SELECT plant, material, max(calday) AS last_sale, count(DISTINCT calday) AS sale_days, sum(qty) AS units FROM l GROUP BY ALL),
s AS (SELECT p.*, (SELECT count(*) FROM d WHERE d.plant = p.plant) AS all_days,
             (SELECT count(*) FROM d WHERE d.plant = p.plant AND d.calday > p.last_sale) AS silent_days FROM p)
SELECT plant, material, last_sale, sale_days, silent_days,
       CASE WHEN silent_days = 0 THEN 1 ELSE pow(1 - sale_days / all_days, silent_days) END::DOUBLE AS chance,
       (units / (all_days - silent_days) * silent_days)::DOUBLE AS missed_units
FROM s
"""
