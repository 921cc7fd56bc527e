"""Constraint checks and the data-quality issue log.

Parquet tables hold no key or length constraints, so they are checked as
aggregations before a table is written. Each check makes one pass with partial
aggregation, so a hot key is counted by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ConstraintViolation(Exception):
    """Raised when a table about to be written breaks a declared constraint."""


def duplicate_keys(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Key values that occur in two or more rows, with their row count."""
    return (df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("row_count"))
            .where(F.col("row_count") > 1))


def require_unique(df: DataFrame, key_cols: list[str], table: str) -> None:
    """Fail when ``key_cols`` repeat; the check reads only the key columns."""
    dup = duplicate_keys(df.select(*key_cols), key_cols).limit(1).collect()
    if dup:
        raise ConstraintViolation(f"{table}: key {key_cols} repeats, e.g. {dup[0].asDict()}")


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Counts of non-NULL ``child_key`` values with no parent row, pre-aggregated before the join."""
    counts = (child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("missing_value"))
              .agg(F.count(F.lit(1)).alias("row_count")))
    parents = parent.select(F.col(parent_key).alias("missing_value")).distinct()
    return counts.join(parents, "missing_value", "left_anti")


def fits_decimal(value: Column, precision: int, scale: int) -> Column:
    """Whether a number, rounded to ``scale`` places, fits ``decimal(precision, scale)``; NULL for NULL."""
    return F.abs(F.round(value, scale)) < F.lit(10 ** (precision - scale))


def fits_int(value: Column) -> Column:
    """Whether a number lies within the range of a 32-bit integer; NULL for NULL."""
    return value.between(-(2**31), 2**31 - 1)


def column_limits(df: DataFrame, table: str, max_lengths: dict[str, Column | str],
                  not_null: list[str], decimals: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Rows breaking maximum lengths (in characters), not-null limits and decimal ranges, per column.

    ``max_lengths`` maps a column name to (expression or column name, limit), and
    ``decimals`` one to the (precision, scale) that its values must fit.
    Returns one row per (table_name, column_name, violation) with violating rows > 0.
    """
    checks: list[tuple[str, str, Column]] = []
    for name, (expr, limit) in max_lengths.items():
        c = F.col(expr) if isinstance(expr, str) else expr
        checks.append((name, "too_long", F.length(c) > limit))
    for name in not_null:
        checks.append((name, "null", F.col(name).isNull()))
    for name, (precision, scale) in (decimals or {}).items():
        checks.append((name, "out_of_range", ~fits_decimal(F.col(name), precision, scale)))
    counts = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(n).alias("column_name"), F.lit(v).alias("violation"),
                              F.col(f"c{i}").alias("violating_rows"))
                     for i, (n, v, _) in enumerate(checks)])
    return (counts.select(F.inline(rows)).where(F.col("violating_rows") > 0)
            .select(F.lit(table).alias("table_name"), "column_name", "violation", "violating_rows"))


def issue_log(marked: DataFrame, rules: list[str], source_table: str, identified: Column,
              failed_col: str = "failed_rules") -> DataFrame:
    """Rows affected per failed rule, numbered in rule order; rules without failures are omitted.

    A row failing two rules counts under both. The result has at most one row per rule.
    """
    order = F.array_position(F.array(*[F.lit(r) for r in rules]), F.col("issue_type"))
    counts = (marked.select(F.explode(failed_col).alias("issue_type"))
              .groupBy("issue_type").agg(F.count(F.lit(1)).cast("int").alias("affected_rows")))
    # The aggregate has at most len(rules) rows, so one ordered window over it is bounded.
    w = Window.orderBy(order)
    return counts.select(
        F.row_number().over(w).cast("bigint").alias("issue_id"),
        F.lit(source_table).alias("source_table"), "issue_type",
        F.concat(F.lit("rows failing rule "), F.col("issue_type")).alias("issue_description"),
        "affected_rows", identified.alias("identified_date"),
    )
