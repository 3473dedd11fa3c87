"""Structured Streaming versions of the footfall, receipt and coupon feeds."""
