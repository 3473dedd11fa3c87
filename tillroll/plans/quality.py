"""Data-quality checks on the loaded tables: code padding, orphans, repeats,
unknown stores, date mismatches, money consistency and load reconciliation.

Each check is one distributed aggregation or join; quarantine splits return the
failing rows with a ``reason`` so that a job can store them apart.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.dates import month_start, parse_run_date
from tillroll.functions.text import row_text, rtrim_blanks
from tillroll.operators.mart import store_plants
from tillroll.plans.report import DEFAULT_END, DEFAULT_START
from tillroll.sources.tables import bounded_broadcast, read_retail

# Code columns whose padding decides whether joins match, with the width each
# may have once trailing blanks are removed.
CODE_COLUMNS = [
    ("stores", "plant", 10),
    ("bills_head", "plant", 4),
    ("traffic", "plant", 4),
    ("coupons", "plant", 10),
    ("coupons", "coupon_promo", 50),
    ("promos", "coupon_promo", 40),
]

FACT_TABLES = ("bills_head", "bills_item", "traffic", "coupons")


def key_padding_audit(t: dict[str, DataFrame]) -> DataFrame:
    """Per code column: rows, NULLs, trailing blanks, lower-case letters, values
    too wide after trimming, and distinct trimmed values.

    One aggregation per table covers all of its code columns, and ``stack``
    turns the single result row into one row per column.
    """
    metrics = ("rows", "nulls", "padded", "lower_case", "too_wide", "distinct_trimmed")
    by_table: dict[str, list[tuple[str, int]]] = {}
    for table, column, width in CODE_COLUMNS:
        by_table.setdefault(table, []).append((column, width))
    parts = []
    for table, columns in by_table.items():
        aggs = []
        for column, width in columns:
            c = F.col(column)
            trimmed = rtrim_blanks(c)
            aggs += [
                F.count(F.lit(1)).alias(f"{column}__rows"),
                F.count(F.when(c.isNull(), F.lit(1))).alias(f"{column}__nulls"),
                F.count(F.when(c.endswith(" "), F.lit(1))).alias(f"{column}__padded"),
                F.count(F.when(c.rlike(r"\p{Ll}"), F.lit(1))).alias(f"{column}__lower_case"),
                F.count(F.when(F.length(trimmed) > width, F.lit(1))).alias(f"{column}__too_wide"),
                F.count_distinct(trimmed).alias(f"{column}__distinct_trimmed"),
            ]
        entries = ", ".join(
            f"'{column}', " + ", ".join(f"{column}__{m}" for m in metrics) for column, _ in columns)
        stacked = F.expr(f"stack({len(columns)}, {entries}) AS (column_name, {', '.join(metrics)})")
        parts.append(t[table].agg(*aggs).select(F.lit(table).alias("table_name"), stacked))
    return reduce(DataFrame.unionByName, parts)


def stores_without_sales(t: dict[str, DataFrame], start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Stores absent from the report of [start, end], with their receipts and
    footfall in the range."""
    start, end = parse_run_date(start), parse_run_date(end)
    in_range = (F.col("calday") >= F.lit(start)) & (F.col("calday") <= F.lit(end))
    heads = t["bills_head"].select("billnum", rtrim_blanks("plant").alias("plant"), "calday")
    sold = (
        heads.where(F.col("billnum").isNotNull())
        .join(t["bills_item"].where(in_range).select("billnum").distinct(), "billnum", "left_semi")
        .select("plant").distinct()
    )
    receipts = (
        heads.where(in_range).groupBy("plant")
        .agg(F.count_distinct("billnum").alias("receipts"))
    )
    foot = (
        t["traffic"].where((F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end)))
        .groupBy(rtrim_blanks("plant").alias("plant"))
        .agg(F.sum("quantity").alias("traffic"))
    )
    stores = t["stores"].select(rtrim_blanks("plant").alias("plant"),
                                rtrim_blanks("plant_txt").alias("plant_txt")).distinct()
    return (
        stores.join(sold, "plant", "left_anti")
        .join(receipts, "plant", "left")
        .join(foot, "plant", "left")
        .select("plant", "plant_txt",
                F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"),
                F.col("traffic").cast("bigint").alias("traffic"))
    )


def orphan_lines(t: dict[str, DataFrame]) -> DataFrame:
    """Receipt numbers of lines with no receipt header (NULL as one group)."""
    per_bill = t["bills_item"].groupBy("billnum").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("netval") + F.col("tax")).cast("decimal(38,2)").alias("gross"),
        F.min("calday").alias("first_day"),
        F.max("calday").alias("last_day"),
    )
    heads = t["bills_head"].select("billnum").where(F.col("billnum").isNotNull()).distinct()
    return per_bill.join(heads, "billnum", "left_anti")


def heads_without_lines(t: dict[str, DataFrame]) -> DataFrame:
    """Receipts with a header but no lines, per store and day."""
    items = t["bills_item"].select("billnum").where(F.col("billnum").isNotNull()).distinct()
    lonely = t["bills_head"].where(F.col("billnum").isNotNull()).join(items, "billnum", "left_anti")
    return lonely.groupBy(rtrim_blanks("plant").alias("plant"), "calday").agg(
        F.count_distinct("billnum").alias("receipts"),
        F.count(F.lit(1)).alias("header_rows"),
    )


def unknown_store_receipts(t: dict[str, DataFrame]) -> DataFrame:
    """Sales recorded at store codes missing from the store list."""
    known = bounded_broadcast(store_plants(t["stores"]).select("plant"), within=t["stores"])
    heads = (
        t["bills_head"].select("billnum", rtrim_blanks("plant").alias("plant"))
        .join(known, "plant", "left_anti")
    )
    per_bill = t["bills_item"].where(F.col("billnum").isNotNull()).groupBy("billnum").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("netval") + F.col("tax")).alias("gross"),
    )
    joined = heads.join(per_bill, "billnum", "left")
    return joined.groupBy("plant").agg(
        F.count_distinct("billnum").alias("receipts"),
        F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("gross").cast("decimal(38,2)").alias("gross"),
    )


def date_mismatch_lines(t: dict[str, DataFrame]) -> DataFrame:
    """Lines dated differently from their receipt, per (receipt month, line month).

    Both sides are reduced to (billnum, day) with a copy count before the join,
    so repeated headers or lines multiply counts, not rows.
    """
    heads = (
        t["bills_head"].where(F.col("billnum").isNotNull() & F.col("calday").isNotNull())
        .groupBy("billnum", F.col("calday").alias("head_day"))
        .agg(F.count(F.lit(1)).alias("head_copies"))
    )
    items = (
        t["bills_item"].where(F.col("billnum").isNotNull() & F.col("calday").isNotNull())
        .groupBy("billnum", F.col("calday").alias("line_day"))
        .agg(F.count(F.lit(1)).alias("line_copies"))
    )
    pairs = heads.join(items, "billnum").where(F.col("head_day") != F.col("line_day"))
    return pairs.groupBy(month_start(F.col("head_day")).alias("head_month"),
                         month_start(F.col("line_day")).alias("line_month")).agg(
        F.sum(F.col("head_copies") * F.col("line_copies")).cast("bigint").alias("lines"),
        F.count_distinct("billnum").alias("receipts"),
        F.max(F.abs(F.datediff("line_day", "head_day"))).cast("int").alias("max_gap_days"),
    )


def line_value_tagged(t: dict[str, DataFrame]) -> DataFrame:
    """Every line with ``reason``: the first failing money rule, NULL if it passes."""
    items = t["bills_item"]
    reason = (
        F.when(F.col("netval").isNull() | F.col("tax").isNull() | F.col("rpa_sat").isNull(),
               F.lit("null_money"))
        .when(F.col("rpa_sat") != F.col("netval") + F.col("tax"), F.lit("gross_mismatch"))
        .when(((F.col("qty") > 0) & (F.col("netval") < 0)) | ((F.col("qty") < 0) & (F.col("netval") > 0)),
              F.lit("sign_mismatch"))
    )
    return items.withColumn("reason", reason)


def line_value_check(t: dict[str, DataFrame]) -> DataFrame:
    """Lines with missing or inconsistent money, with the first failing rule."""
    return line_value_tagged(t).where(F.col("reason").isNotNull())


def duplicate_fact_rows(t: dict[str, DataFrame]) -> DataFrame:
    """Whole rows occurring more than once in each fact table, as text."""
    parts = []
    for name in FACT_TABLES:
        df = t[name]
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(counted.where(F.col("copies") >= 2).select(
            F.lit(name).alias("table_name"), row_text(df).alias("row_text"), "copies"))
    return reduce(DataFrame.unionByName, parts)


def load_reconciliation(t: dict[str, DataFrame], start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per fact table: rows offered in [start, end], distinct and repeated rows
    among them, rows without a date and rows outside the range."""
    start, end = parse_run_date(start), parse_run_date(end)
    parts = []
    for name, date_col in schemas.FACT_DATE_COLUMNS.items():
        df = t[name]
        trimmed = df.select(*[
            rtrim_blanks(c).alias(c) if dict(df.dtypes)[c] == "string" else F.col(c)
            for c in df.columns
        ])
        d, none = F.col(date_col), F.lit(0).cast("bigint")
        in_range = (d >= F.lit(start)) & (d <= F.lit(end))
        # Only rows of the range are grouped; of the others the date alone is read.
        inside = trimmed.where(in_range).groupBy(*trimmed.columns).agg(F.count(F.lit(1)).alias("source_rows")).select(
            "source_rows", F.lit(1).cast("bigint").alias("distinct_rows"), none.alias("null_date_rows"), none.alias("outside_rows"))
        others = df.agg(F.count_if(d.isNull()).alias("null_date_rows"), F.count_if(~in_range).alias("outside_rows")).select(
            none.alias("source_rows"), none.alias("distinct_rows"), "null_date_rows", "outside_rows")
        parts.append(inside.unionByName(others).agg(*[F.sum(c).alias(c) for c in others.columns]).select(
            F.lit(name).alias("table_name"),
            F.col("source_rows").cast("bigint").alias("source_rows"),
            F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
            (F.col("source_rows") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
            F.col("null_date_rows").cast("bigint").alias("null_date_rows"),
            F.col("outside_rows").cast("bigint").alias("outside_rows"),
        ))
    return reduce(DataFrame.unionByName, parts)


def _runner(fn):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(read_retail(spark, source_dir))
    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"{fn.__doc__.splitlines()[0]}  Reads the tables under ``source_dir``."
    return run


run_key_padding_audit = _runner(key_padding_audit)
run_stores_without_sales = _runner(stores_without_sales)
run_orphan_lines = _runner(orphan_lines)
run_heads_without_lines = _runner(heads_without_lines)
run_unknown_store_receipts = _runner(unknown_store_receipts)
run_date_mismatch_lines = _runner(date_mismatch_lines)
run_line_value_check = _runner(line_value_check)
run_duplicate_fact_rows = _runner(duplicate_fact_rows)
run_load_reconciliation = _runner(load_reconciliation)


_W = dict(start=DEFAULT_START.isoformat(), end=DEFAULT_END.isoformat())

# Reference SQL (DuckDB).
KEY_PADDING_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tb}' AS table_name, '{col}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE {col} IS NULL) AS nulls,
       count(*) FILTER (WHERE {col} LIKE '% ') AS padded,
       count(*) FILTER (WHERE regexp_matches({col}, '\\p{{Ll}}')) AS lower_case,
       count(*) FILTER (WHERE length(rtrim({col})) > {w}) AS too_wide,
       count(DISTINCT rtrim({col})) AS distinct_trimmed
FROM {tb}""" for tb, col, w in CODE_COLUMNS)

STORES_WITHOUT_SALES_SQL = """
WITH s AS (SELECT DISTINCT rtrim(plant) AS plant, rtrim(plant_txt) AS plant_txt FROM stores),
sold AS (SELECT DISTINCT rtrim(h.plant) AS plant FROM bills_head h
         WHERE h.billnum IN (SELECT billnum FROM bills_item
                             WHERE calday BETWEEN DATE '{start}' AND DATE '{end}')),
r AS (SELECT rtrim(plant) AS plant, count(DISTINCT billnum) AS receipts FROM bills_head
      WHERE calday BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1),
f AS (SELECT rtrim(plant) AS plant, sum(quantity) AS traffic FROM traffic
      WHERE date BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY 1)
SELECT s.plant, s.plant_txt, coalesce(r.receipts, 0) AS receipts, CAST(f.traffic AS BIGINT) AS traffic
FROM s LEFT JOIN r ON r.plant = s.plant LEFT JOIN f ON f.plant = s.plant
WHERE s.plant IS NULL OR s.plant NOT IN (SELECT plant FROM sold WHERE plant IS NOT NULL)
""".format(**_W)

ORPHAN_LINES_SQL = """
SELECT billnum, count(*) AS lines, CAST(sum(netval + tax) AS DECIMAL(38,2)) AS gross,
       min(calday) AS first_day, max(calday) AS last_day
FROM bills_item
WHERE billnum IS NULL OR billnum NOT IN (SELECT billnum FROM bills_head WHERE billnum IS NOT NULL)
GROUP BY billnum
"""

HEADS_WITHOUT_LINES_SQL = """
SELECT rtrim(plant) AS plant, calday, count(DISTINCT billnum) AS receipts, count(*) AS header_rows
FROM bills_head
WHERE billnum IS NOT NULL
  AND billnum NOT IN (SELECT billnum FROM bills_item WHERE billnum IS NOT NULL)
GROUP BY 1, 2
"""

UNKNOWN_STORE_RECEIPTS_SQL = """
WITH h AS (SELECT billnum, rtrim(plant) AS plant FROM bills_head
           WHERE plant IS NULL OR rtrim(plant) NOT IN
                 (SELECT rtrim(plant) FROM stores WHERE plant IS NOT NULL))
SELECT h.plant, count(DISTINCT h.billnum) AS receipts, count(bi.billnum) AS lines,
       CAST(sum(bi.netval + bi.tax) AS DECIMAL(38,2)) AS gross
FROM h LEFT JOIN bills_item bi ON bi.billnum = h.billnum
GROUP BY h.plant
"""

DATE_MISMATCH_LINES_SQL = """
SELECT date_trunc('month', h.calday)::DATE AS head_month,
       date_trunc('month', bi.calday)::DATE AS line_month,
       count(*) AS lines, count(DISTINCT bi.billnum) AS receipts,
       CAST(max(abs(bi.calday - h.calday)) AS INTEGER) AS max_gap_days
FROM bills_head h JOIN bills_item bi ON bi.billnum = h.billnum
WHERE h.calday IS NOT NULL AND bi.calday IS NOT NULL AND h.calday <> bi.calday
GROUP BY 1, 2
"""

LINE_VALUE_CHECK_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN netval IS NULL OR tax IS NULL OR rpa_sat IS NULL THEN 'null_money'
                 WHEN rpa_sat <> netval + tax THEN 'gross_mismatch'
                 WHEN (qty > 0 AND netval < 0) OR (qty < 0 AND netval > 0) THEN 'sign_mismatch'
            END AS reason
  FROM bills_item) WHERE reason IS NOT NULL
"""

DUPLICATE_FACT_ROWS_SQL = """
SELECT 'bills_head' AS table_name,
       concat_ws('|', coalesce(CAST(billnum AS VARCHAR), ''), coalesce(plant, ''),
                 coalesce(strftime(calday, '%Y-%m-%d'), '')) AS row_text, count(*) AS copies
FROM bills_head GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'bills_item', concat_ws('|', coalesce(CAST(billnum AS VARCHAR), ''),
       coalesce(CAST(billitem AS VARCHAR), ''), coalesce(CAST(material AS VARCHAR), ''),
       coalesce(CAST(qty AS VARCHAR), ''), coalesce(CAST(netval AS VARCHAR), ''),
       coalesce(CAST(tax AS VARCHAR), ''), coalesce(CAST(rpa_sat AS VARCHAR), ''),
       coalesce(strftime(calday, '%Y-%m-%d'), '')), count(*)
FROM bills_item GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'traffic', concat_ws('|', coalesce(plant, ''), coalesce(strftime(date, '%Y-%m-%d'), ''),
       coalesce(time, ''), coalesce(frame_id, ''), coalesce(CAST(quantity AS VARCHAR), '')), count(*)
FROM traffic GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'coupons', concat_ws('|', coalesce(plant, ''), coalesce(day, ''), coalesce(coupon_num, ''),
       coalesce(coupon_promo, ''), coalesce(CAST(material AS VARCHAR), ''),
       coalesce(CAST(bill AS VARCHAR), '')), count(*)
FROM coupons GROUP BY ALL HAVING count(*) >= 2
"""

LOAD_RECONCILIATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tb}' AS table_name, count(*) FILTER (WHERE {d} BETWEEN DATE '{{start}}' AND DATE '{{end}}') AS source_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {trim} FROM {tb}
                              WHERE {d} BETWEEN DATE '{{start}}' AND DATE '{{end}}')) AS distinct_rows,
       count(*) FILTER (WHERE {d} BETWEEN DATE '{{start}}' AND DATE '{{end}}')
         - (SELECT count(*) FROM (SELECT DISTINCT {trim} FROM {tb}
                                  WHERE {d} BETWEEN DATE '{{start}}' AND DATE '{{end}}')) AS repeated_rows,
       count(*) FILTER (WHERE {d} IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE {d} IS NOT NULL AND {d} NOT BETWEEN DATE '{{start}}' AND DATE '{{end}}') AS outside_rows
FROM {tb}""" for tb, d, trim in [
        ("traffic", "date", "rtrim(plant), date, rtrim(time), rtrim(frame_id), quantity"),
        ("bills_head", "calday", "billnum, rtrim(plant), calday"),
        ("bills_item", "calday", "*"),
    ]).format(**_W)
