"""Surrogate keys: new rows get unique, increasing keys; existing keys never change.

A global ``row_number()`` would pull every row into one task. Instead the rows
are range-partitioned on their order columns and sorted within partitions.
Each row records its partition id and its position inside the partition; only
the per-partition row counts reach the driver (one small row per partition),
and each row's key is

    start + rows in earlier partitions + position within its partition + 1

which equals ``start + row_number() OVER (ORDER BY order_cols)``.

The order columns must be unique. The range bounds are fixed when the plan is
prepared, so a partition recomputed after the loss of an executor gets the same
rows in the same order, and therefore the same keys.
"""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


_local = threading.local()


def _held() -> list[DataFrame]:
    """Frames cached by ``assign_keys`` in this thread, until the write that consumes them."""
    if not hasattr(_local, "held"):
        _local.held = []
    return _local.held


def release_held() -> None:
    """Unpersist the placements cached by ``assign_keys`` once their keyed rows are written."""
    held = _held()
    while held:
        held.pop().unpersist()


def max_key(df: DataFrame | None, key_col: str, floor: int = 0) -> int:
    """Greatest existing key, or ``floor`` for an empty or missing table (one scalar)."""
    if df is None:
        return floor
    value = df.agg(F.max(key_col)).first()[0]
    return floor if value is None or value < floor else int(value)


def assign_keys(df: DataFrame, order_cols: list[str | Column], key_col: str, start_after: int = 0,
                num_partitions: int | None = None, part_rows: int | None = None) -> DataFrame:
    """Add ``key_col`` = ``start_after`` + rank of each row in ``order_cols`` order (unique columns); ``part_rows`` as in ``number_rows``."""
    # The input is cached so that sampling the range bounds and placing the rows compute it once.
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    _held().append(df)
    placed = deal_in_order(df, order_cols, num_partitions).sortWithinPartitions(*order_cols).persist(StorageLevel.MEMORY_AND_DISK)
    _held().append(placed)
    return number_rows(placed, key_col, start_after, part_rows)


def deal_in_order(df: DataFrame, order_cols: list[str | Column], num_partitions: int | None = None) -> DataFrame:
    """``df`` in ranges of ``order_cols``: each partition holds the rows that follow those of the one before."""
    return df.repartitionByRange(num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *order_cols)


def number_rows(placed: DataFrame, key_col: str, start_after: int = 0, part_rows: int | None = None) -> DataFrame:
    """Add ``key_col`` to rows that already stand in key order, across partitions and within them.

    With ``part_rows``, partitions are joined afterwards until they hold about so many rows.
    ``placed`` is read twice, to count its partitions and to number its rows, so it should be cached or filter a cached frame.
    """
    pid = F.spark_partition_id()
    counts = {r["__pid"]: r["n"] for r in placed.select(pid.alias("__pid")).groupBy("__pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    placed = placed.withColumns({"__pid": pid, "__pos": F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)})
    if not counts:
        return placed.withColumn(key_col, F.lit(None).cast("bigint")).drop("__pid", "__pos")
    offsets, running = [], start_after
    for p in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("__pid") + 1)
    keyed = placed.withColumn(key_col, (offset + F.col("__pos") + 1).cast("bigint")).drop("__pid", "__pos")
    return keyed.coalesce(max(1, (running - start_after) // part_rows)) if part_rows else keyed
