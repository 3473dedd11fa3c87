"""Declared schemas of the retail tables.

Columns are bound by position, so the order below is the order of every source.
Text columns carry their fixed width in the field metadata (``width``): on load the
value is right-trimmed of blanks and must then fit that width.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(17, 2)


def _text(name: str, width: int | None = None) -> T.StructField:
    meta = {"width": width} if width else {}
    return T.StructField(name, T.StringType(), True, meta)


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


# Widths of the fact tables' codes are those of the stored tables: a store code is
# four characters in facts and ten in lookups.
TRAFFIC = T.StructType([
    _text("plant", 4),
    _field("date", T.DateType()),
    _text("time", 6),
    _text("frame_id", 10),
    _field("quantity", T.IntegerType()),
])

BILLS_HEAD = T.StructType([
    _field("billnum", T.LongType()),
    _text("plant", 4),
    _field("calday", T.DateType()),
])

BILLS_ITEM = T.StructType([
    _field("billnum", T.LongType()),
    _field("billitem", T.LongType()),
    _field("material", T.LongType()),
    _field("qty", T.LongType()),
    _field("netval", MONEY),
    _field("tax", MONEY),
    _field("rpa_sat", MONEY),
    _field("calday", T.DateType()),
])

STORES = T.StructType([
    _text("plant", 10),
    _text("plant_txt", 30),
])

COUPONS = T.StructType([
    _text("plant", 10),
    _text("day", 20),
    _text("coupon_num", 30),
    _text("coupon_promo", 50),
    _field("material", T.LongType()),
    _field("bill", T.LongType()),
])

PROMOS = T.StructType([
    _text("coupon_promo", 40),
    _text("promo_name", 30),
    _field("promo_type", T.IntegerType()),
    _field("material", T.LongType()),
    _field("discount", T.IntegerType()),
])

PROMO_TYPES = T.StructType([
    _field("promo_type", T.IntegerType()),
    _text("promo_txt", 50),
])

LOGS = T.StructType([
    T.StructField("log_id", T.LongType(), False),
    T.StructField("log_timestamp", T.TimestampType(), False),
    T.StructField("log_type", T.StringType(), False),
    T.StructField("log_msg", T.StringType(), False),
    T.StructField("log_location", T.StringType(), True),
    T.StructField("is_error", T.BooleanType(), True),
    T.StructField("log_user", T.StringType(), True),
])

# The store report (the mart).  Money is exact decimal, ratios are doubles.
REPORT = T.StructType([
    _field("plant", T.StringType()),
    _field("plant_txt", T.StringType()),
    _field("revenue", T.DecimalType(38, 2)),
    _field("discount", T.DecimalType(38, 4)),
    _field("revenue_no_discounts", T.DecimalType(38, 4)),
    _field("goods_sold", T.IntegerType()),
    _field("bills_num", T.IntegerType()),
    _field("traffic", T.IntegerType()),
    _field("goods_with_promo", T.IntegerType()),
    _field("goods_with_discount", T.DoubleType()),
    _field("avg_number_goods", T.DoubleType()),
    _field("conversion", T.DoubleType()),
    _field("avg_bill", T.DoubleType()),
    _field("arpu", T.DoubleType()),
])

REPORT_COLUMNS = [f.name for f in REPORT.fields]

TABLES: dict[str, T.StructType] = {
    "traffic": TRAFFIC,
    "bills_head": BILLS_HEAD,
    "bills_item": BILLS_ITEM,
    "stores": STORES,
    "coupons": COUPONS,
    "promos": PROMOS,
    "promo_types": PROMO_TYPES,
}

# The date column of each fact table, used by range loads.
FACT_DATE_COLUMNS = {
    "traffic": "date",
    "bills_head": "calday",
    "bills_item": "calday",
}

LOOKUPS = ("stores", "coupons", "promos", "promo_types")


def widths(schema: T.StructType) -> dict[str, int]:
    """Width limits of the text columns of a schema."""
    return {f.name: f.metadata["width"] for f in schema.fields if f.metadata.get("width")}
