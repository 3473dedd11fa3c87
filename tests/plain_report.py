"""The store report computed row by row with pandas, to compare results with.

Every stored line in the period meets its receipts, their stores, and the coupons and
promotions of its product; the measures are sums and distinct counts of those rows.
"""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

TEXT = ("plant", "plant_txt", "coupon_promo", "coupon_num")


def load(source: str) -> dict[str, pd.DataFrame]:
    """The tables with text trimmed of trailing blanks."""
    out = {}
    for name in ("stores", "promos", "bills_head", "bills_item", "coupons", "traffic"):
        table = pd.read_parquet(os.path.join(source, f"{name}.parquet"), dtype_backend="pyarrow")
        for column in set(TEXT) & set(table):
            table[column] = table[column].str.rstrip(" ")
        out[name] = table
    return out


def between(table: pd.DataFrame, column: str, start: dt.date, end: dt.date) -> pd.DataFrame:
    return table[table[column].map(lambda d: pd.notna(d) and start <= d <= end).astype(bool)]


def report(tables: dict[str, pd.DataFrame], start=dt.date(2021, 1, 1), end=dt.date(2021, 2, 28), period=None,
           exact_percent=False, zero_discount=False) -> pd.DataFrame:
    """The report; ``period`` maps a line's day to a first key column."""
    coupons = tables["coupons"].dropna(subset=["bill", "material"])[["bill", "material", "coupon_num", "coupon_promo"]]
    promos = tables["promos"].dropna(subset=["coupon_promo"])[["coupon_promo", "promo_type", "discount"]]
    known = coupons.dropna(subset=["coupon_promo"]).merge(promos, how="left", on="coupon_promo")
    coupons = pd.concat([known, coupons[coupons.coupon_promo.isna()]]).rename(columns={"bill": "billnum"})
    lines = between(tables["bills_item"], "calday", start, end).dropna(subset=["billnum"])
    lines = lines.assign(gross=(lines.netval + lines.tax).astype("float64"), period="" if period is None else lines.calday.map(period))
    heads = tables["bills_head"].dropna(subset=["billnum", "plant"])[["billnum", "plant"]]
    rows = lines[["billnum", "material", "qty", "gross", "period"]].merge(heads, on="billnum").merge(
        tables["stores"].dropna(subset=["plant"]), on="plant")
    rows = rows.merge(coupons, how="left", on=["billnum", "material"])
    discount, kind = rows.discount.astype("float64"), rows.promo_type.astype("float64")
    share = discount / 100 if exact_percent else (discount / 100).map(lambda x: float(int(x)) if pd.notna(x) else x)
    rows["disc"] = discount.where(kind == 1, share * rows.gross)
    visitors = tables["traffic"].dropna(subset=["plant"]).groupby("plant").quantity.sum()
    out = []
    for (key, plant, text), own in rows.groupby(["period", "plant", "plant_txt"], dropna=False):
        revenue, units = own.gross.sum(min_count=1), own.qty.sum(min_count=1)
        cut = own.disc.sum(min_count=1)
        cut = 0.0 if zero_discount and pd.isna(cut) else cut
        bills, seen, numbers = own.billnum.nunique(), int(visitors.get(plant, 0) or 0), own.coupon_num.nunique()
        ratio = lambda a, b: float(a) / float(b) if pd.notna(a) and pd.notna(b) and b else None
        out.append((key, plant, text, revenue, cut, revenue - cut, units, bills, seen, numbers, ratio(numbers, units),
                    ratio(units, bills), ratio(bills, seen), ratio(revenue, bills), ratio(revenue, seen)))
    names = ["period", "plant", "plant_txt", "revenue", "discount", "revenue_no_discounts", "goods_sold", "bills_num", "traffic",
             "goods_with_promo", "goods_with_discount", "avg_number_goods", "conversion", "avg_bill", "arpu"]
    frame = pd.DataFrame(out, columns=names).astype({"plant_txt": object})
    return frame if period else frame.drop(columns="period")
