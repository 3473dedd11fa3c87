"""Date parsing and calendar expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms a receipt day can take in the coupon feed, tried in this order.
DAY_FORMATS = ("yyyyMMdd", "yyyy-MM-dd", "dd.MM.yyyy")


def parse_day_text(text: Column, formats: tuple[str, ...] = DAY_FORMATS) -> Column:
    """Parse day text in any of ``formats`` after trimming blanks; NULL otherwise."""
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_date(trimmed, fmt) for fmt in formats])


def parse_run_date(value: str | dt.date) -> dt.date:
    """A job parameter given as ``yyyyMMdd`` or ``yyyy-MM-dd`` text, or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    for fmt in ("%Y%m%d", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt).date()
        except ValueError:
            continue
    raise ValueError(f"not a yyyyMMdd or yyyy-MM-dd date: {value!r}")


def month_start(day: Column) -> Column:
    """First day of the day's calendar month."""
    return F.trunc(day, "month")


def month_end(day: Column) -> Column:
    """Last day of the day's calendar month (leap years included)."""
    return F.last_day(day)


def to_compact(day: Column) -> Column:
    """The day as ``yyyyMMdd`` text."""
    return F.date_format(day, "yyyyMMdd")


def last_day_of_month(day: dt.date) -> dt.date:
    """Python counterpart of :func:`month_end` for job parameters."""
    first_next = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return first_next - dt.timedelta(days=1)
