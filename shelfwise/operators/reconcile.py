"""Reconciling two loads of the same rows, and profiling a table.

Row fingerprints are the md5 of a delimited rendering in which NULL is marked,
so NULL and the empty string differ and the columns cannot run together. The
checksum of a side is the sum of the first 60 bits of its fingerprints, which
does not depend on row order or partitioning.

Two tables are compared by the checksums of parts of their keys first. Parts that
differ are divided once more, and only rows of parts that still differ are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARK = "\\N"
PARTS = 4096


def row_fingerprint(cols: list[str]) -> Column:
    rendered = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_MARK)) for c in cols]
    return F.md5(F.concat_ws("\u0001", *rendered))


def with_fingerprint(df: DataFrame, cols: list[str]) -> DataFrame:
    """``cols`` and ``fingerprint``, the first 60 bits of the row's, which checksums add up."""
    return df.select(*cols, F.conv(F.substring(row_fingerprint(cols), 1, 15), 16, 10).cast("bigint").alias("fingerprint"))


def checksum(fingerprinted: DataFrame) -> DataFrame:
    """Row count and order-independent checksum of rows that have their fingerprint."""
    return fingerprinted.agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.col("fingerprint").cast("decimal(38,0)")).alias("checksum"))


def _part(key: str, level: int) -> Column:
    """Which of ``PARTS`` parts a key falls in; each level divides anew."""
    return F.pmod(F.xxhash64(F.lit(level), key), F.lit(PARTS))


def _differing_parts(left: DataFrame, right: DataFrame, parts: list[str]) -> DataFrame:
    """The parts whose rows don't have the same count and checksum on both sides."""
    number = F.col("fingerprint").cast("decimal(38,0)")
    a, b = (side.groupBy(*parts).agg(F.count(F.lit(1)).alias(f"{x}_rows"), F.sum(number).alias(f"{x}_sum")) for x, side in (("l", left), ("r", right)))
    same = (F.col("l_rows") == F.col("r_rows")) & (F.col("l_sum") == F.col("r_sum"))
    return a.join(b, parts, "full_outer").where(~F.coalesce(same, F.lit(False))).select(*parts)


def compare_tables(left: DataFrame, right: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """The result of ``compare_by_key``, without joining the rows of parts that are equal.

    Equal tables cost one aggregation each. ``PARTS`` bounds the first comparison. Where over half of its
    parts differ, differences are spread too widely to divide further, and all rows are joined at once.
    """
    return compare_fingerprinted(*[with_fingerprint(side, [key, *cols]) for side in (left, right)], key, cols)


def compare_fingerprinted(left: DataFrame, right: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``compare_tables`` of sides that have their fingerprints. Each is read several times, so cache what is dear to compute."""
    parted = [side.withColumns({"part": _part(key, 0), "section": _part(key, 1)}) for side in (left, right)]
    parts = [r["part"] for r in _differing_parts(*parted, ["part"]).collect()]
    if 2 * len(parts) > PARTS:
        return compare_by_key(left, right, key, cols)
    parted = [side.where(F.col("part").isin(parts)) for side in parted]
    sections = _differing_parts(*parted, ["part", "section"])
    return compare_by_key(*[side.join(sections, ["part", "section"], "left_semi") for side in parted], key, cols)


def compare_by_key(left: DataFrame, right: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key that differs: 'missing' (left only), 'extra' (right only) or 'changed'."""
    rows_l = left.select(key, F.lit(True).alias("in_left"), *[F.col(c).alias(f"l_{c}") for c in cols])
    rows_r = right.select(key, F.lit(True).alias("in_right"), *[F.col(c).alias(f"r_{c}") for c in cols])
    joined = rows_l.join(rows_r, key, "full_outer")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
    status = (F.when(F.col("in_right").isNull(), "missing").when(F.col("in_left").isNull(), "extra")
              .when(changed, "changed"))
    return joined.select(key, status.alias("status")).where(F.col("status").isNotNull())


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values, minimum and maximum rendered as text.

    Distinct values are counted from (column, value) rows, which each task reduces
    before they are shuffled; everything else comes from one plain aggregate.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"n{i}"), F.min(col).cast("string").alias(f"lo{i}"), F.max(col).cast("string").alias(f"hi{i}")]
    wide = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("column"), F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                              F.col(f"lo{i}").alias("min_value"), F.col(f"hi{i}").alias("max_value")) for i, c in enumerate(df.columns)])
    values = F.array(*[F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(df.columns)])
    distinct = df.select(F.inline(values)).distinct().groupBy("column").agg(F.count("value").alias("distinct_count"))
    return (wide.select(F.col("rows").alias("row_count"), F.inline(rows)).join(F.broadcast(distinct), "column", "left")
            .select("column_name", "row_count", "null_count", F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"), "min_value", "max_value"))
