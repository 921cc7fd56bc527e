"""Business-key to surrogate-key lookups against dimensions.

A lookup is a left join of the fact rows to a dimension on the business key.
Small dimensions are broadcast only when their size is known to be bounded:
either fixed by nature (days, stores) or checked by a row count under a limit.
Larger ones are shuffled and left to adaptive execution, which splits skewed
keys. A key that is NULL on the fact side cannot match, so those rows get a
spread join key to keep them out of a single hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) broadcast after a size check.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(dim: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT,
                      known_rows: int | None = None) -> DataFrame:
    """Broadcast ``dim`` when its row count (given or counted) is within ``row_limit``."""
    rows = known_rows if known_rows is not None else dim.count()
    return F.broadcast(dim) if rows <= row_limit else dim


def lookup(rows: DataFrame, dim: DataFrame, row_key: str | Column, dim_key: str,
           take: list[str], broadcast: bool = False, null_spread: int = 0,
           spread_by: str | None = None) -> DataFrame:
    """Left-join ``take`` columns of ``dim`` to ``rows`` where ``row_key`` equals ``dim_key``.

    ``dim`` must be unique on ``dim_key`` (check it with ``check_unique``) so
    the lookup never multiplies rows. With ``null_spread`` > 0, fact rows with a
    NULL key are spread over that many shuffle buckets by ``spread_by``.
    """
    key = F.col(row_key) if isinstance(row_key, str) else row_key
    d = dim.select(F.col(dim_key).alias("__dk"), *[F.col(c) for c in take])
    if broadcast:
        d = F.broadcast(d)
    if null_spread and spread_by:
        r = rows.withColumn("__rk", key).withColumn(
            "__spread", F.when(key.isNull(), F.pmod(F.xxhash64(spread_by), F.lit(null_spread))).otherwise(0))
        d = d.withColumn("__dspread", F.lit(0).cast("bigint"))
        joined = r.join(d, (F.col("__rk") == F.col("__dk")) & (F.col("__spread") == F.col("__dspread")), "left")
        return joined.drop("__rk", "__dk", "__spread", "__dspread")
    r = rows.withColumn("__rk", key)
    return r.join(d, F.col("__rk") == F.col("__dk"), "left").drop("__rk", "__dk")
