"""tillroll: a retail sales mart on Spark.

Loads stores, promotions, coupons, receipts, receipt lines and hourly footfall,
computes the per-store sales report (revenue, discounts, basket size, conversion,
revenue per visitor, ...) for any date range, publishes it, keeps an audit log and
profiles data quality and skew.  Every transformation is a DataFrame function, so
Catalyst plans it and the work runs on the executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
