"""Money and ratio expressions of the mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gross(netval: str | Column = "netval", tax: str | Column = "tax") -> Column:
    """Gross line value ``netval + tax``; NULL when either part is NULL."""
    netval = F.col(netval) if isinstance(netval, str) else netval
    tax = F.col(tax) if isinstance(tax, str) else tax
    return netval + tax


def whole_hundreds(discount: Column) -> Column:
    """``discount div 100``: integer division truncating toward zero, as bigint.

    ``discount - discount % 100`` is an exact multiple of 100 (Spark's ``%`` keeps
    the dividend's sign), so the division below is exact.
    """
    d = discount.cast("bigint")
    return ((d - d % 100) / 100).cast("bigint")


def mart_discount_term(promo_type: Column, discount: Column, line_gross: Column) -> Column:
    """Discount one joined row adds, by the mart's rule.

    Type 1 is a fixed amount.  Any other type, NULL included, is a whole percent,
    divided by 100 with truncating integer division before it multiplies the gross
    value, so percentages below 100 add nothing.
    """
    return F.when(promo_type == 1, discount.cast("decimal(38,4)")).otherwise(
        whole_hundreds(discount) * line_gross
    )


def exact_discount_term(promo_type: Column, discount: Column, line_gross: Column) -> Column:
    """Discount by the corrected rule: percentages are exact (``discount x 0.01``)."""
    return F.when(promo_type == 1, discount.cast("decimal(38,4)")).otherwise(
        discount.cast("decimal(10,0)") * F.lit(0.01).cast("decimal(3,2)") * line_gross
    )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
