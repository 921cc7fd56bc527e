"""Keeping one row per key, and the top rows per group.

Both shuffle on the group key. The top-k operator first keeps k rows per
(group, salt bucket), so a group holding a third of all rows is ranked by many
tasks and only k x buckets rows per group meet in the final ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each key under ``order`` (a total order makes it deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def latest_per_key(df: DataFrame, keys: list[str], ts_col: str, tie_breakers: list[str] | None = None) -> DataFrame:
    """The row with the greatest ``ts_col`` per key; ties go to the greatest tie-breaker values."""
    order = [F.col(ts_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in (tie_breakers or [])]
    return first_per_key(df, keys, order)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_col: str | None = None, buckets: int = 16) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their 1-based rank.

    ``salt_col`` (a column that spreads one group's rows, e.g. the item id) splits
    each group into ``buckets`` parts that are cut to ``k`` rows first.
    """
    if salt_col is not None:
        salted = df.withColumn("__salt", F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets)))
        w1 = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
        df = salted.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1", "__salt")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
