"""Frequent items in one pass: mergeable Misra-Gries summaries.

Each partition keeps at most ``k`` counters.  A batch of rows is first counted
exactly (a vectorised ``value_counts``), then merged into the counters; when
more than ``k`` remain, the (k+1)-th largest count is subtracted from all of
them and the non-positive ones are dropped.  This is the mergeable summary of
Agarwal et al. (2012): every estimate is a lower bound on the true count, and
the undercount of a partition of n rows is at most n / (k + 1).

Partition summaries are merged by summing per item (a grouped aggregation), so
the undercount of the total is at most N / (k + 1) for N rows, and nothing is
ever overcounted.  Only k counters per partition cross the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def misra_gries(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per-item lower-bound counts of ``column`` (NULLs ignored): columns
    ``item`` and ``count``, with total undercount at most rows / (k + 1)."""
    item_type = df.schema[column].dataType.simpleString()

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64", index=pd.Index([], dtype="int64") if item_type == "bigint" else None)
        for batch in batches:
            exact = batch[column].value_counts()
            counters = _reduce(counters.add(exact, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": counters.index.values, "count": counters.values.astype("int64")})

    # Without NULLs, whole numbers stay whole numbers in pandas and keep all digits.
    partials = df.select(column).where(F.col(column).isNotNull()).mapInPandas(summarise, f"item {item_type}, count long")
    return partials.groupBy("item").agg(F.sum("count").alias("count"))
