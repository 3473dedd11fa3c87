"""Exact top-k per group that stays balanced when one group is huge.

A window over ``partitionBy(group)`` sorts each group in one task, so a store or
key holding a third of all rows would become one giant task.  Here the group is
first split by a salt derived from the row's own key: each (group, salt) slice
keeps its rows of rank <= k, ties included, and only those candidates meet in the
final per-group window.

Exactness: a row of global rank r <= k has fewer than k rows above it overall,
hence fewer than k inside its slice, so it survives.  A row of global rank > k
either was dropped or has at least k surviving rows above it (each dropped
row's slice keeps k rows above it), so its final rank also exceeds k.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALTS = 32


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_key: Column, salts: int = DEFAULT_SALTS,
                    rank_name: str = "rank") -> DataFrame:
    """Rows of ``df`` whose ``rank()`` within ``group`` under ``order`` is <= k.

    ``order`` lists sort expressions (for example ``F.desc_nulls_last("gross")``);
    ties share a rank and are all kept.  ``salt_key`` must be a column that is
    distinct across the rows of a group (such as the ranked key itself).
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_key), F.lit(salts)))
    local = Window.partitionBy(*group, "_salt").orderBy(*order)
    candidates = (
        salted.withColumn("_local_rank", F.rank().over(local))
        .where(F.col("_local_rank") <= k)
        .drop("_local_rank", "_salt")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank_name, F.rank().over(final))
        .where(F.col(rank_name) <= k)
    )
