"""Slowly changing dimensions as joins, not row-by-row updates.

Both operators take the current dimension snapshot and one incoming row per
business key, and return the next snapshot. History rows of a Type 2 dimension
bypass the join. The current rows and the incoming rows meet in one full outer
join on the business key; kept, expired and inserted rows come out of it, and
only inserted rows need new surrogate keys (``assign_keys``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.keys import assign_keys, max_key

VALIDITY_COLUMNS = ["start_date", "end_date", "is_current", "record_created_date", "record_modified_date"]


_VALIDITY_TYPES = {"start_date": "timestamp_ntz", "end_date": "timestamp_ntz", "is_current": "boolean",
                   "record_created_date": "timestamp_ntz", "record_modified_date": "timestamp_ntz"}


def _empty_dim(incoming: DataFrame, surrogate_key: str, validity: list[str]) -> DataFrame:
    """An empty dimension with the incoming columns, a surrogate key and validity columns."""
    return incoming.where(F.lit(False)).select(
        F.lit(None).cast("bigint").alias(surrogate_key), "*",
        *[F.lit(None).cast(_VALIDITY_TYPES[c]).alias(c) for c in validity])


def differs(a: Column, b: Column, null_safe: bool = True) -> Column:
    """True when two values differ; with ``null_safe`` a change to or from NULL counts."""
    if null_safe:
        return ~a.eqNullSafe(b)
    return F.coalesce(a != b, F.lit(False))


def any_differs(cols: list[str], left: str, right: str, null_safe: bool = True) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | differs(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"), null_safe)
    return out


def classify_changes(current: DataFrame, incoming: DataFrame, key: str, fixed: list[str],
                     changing: list[str], label_col: str = "change_class", null_safe: bool = True) -> DataFrame:
    """Label each incoming row 'new', 'fixed', 'changing' or 'unchanged' against the current rows.

    The labels are checked in that order: no current row, a fixed attribute
    differs, a changing attribute differs, otherwise unchanged.
    """
    cur = current.select(key, *fixed, *changing).alias("c")
    inc = incoming.alias("i")
    joined = inc.join(cur, F.col(f"i.{key}") == F.col(f"c.{key}"), "left")
    label = (
        F.when(F.col(f"c.{key}").isNull(), "new")
        .when(any_differs(fixed, "c", "i", null_safe), "fixed")
        .when(any_differs(changing, "c", "i", null_safe), "changing")
        .otherwise("unchanged")
    )
    return joined.select("i.*", label.alias(label_col))


def scd2_apply(dim: DataFrame | None, incoming: DataFrame, *, key: str, surrogate_key: str,
               attributes: list[str], as_of: Column,
               new_version: Callable[[str, str], Column], start_after: int | None = None) -> DataFrame:
    """Apply one batch to a Type 2 dimension and return every version.

    ``incoming`` has one row per ``key`` with ``attributes``. ``new_version(c, i)``
    decides, for a key present on both sides (aliases ``c`` current and ``i``
    incoming), whether the current row expires and a new version is inserted.
    Keys absent from the batch stay current. New keys follow the greatest
    existing key in ascending business-key order. Ranges are [start, end).
    """
    cols = [surrogate_key, key, *attributes, *VALIDITY_COLUMNS]
    inc = incoming.select(key, *attributes)
    start = start_after if start_after is not None else max_key(dim, surrogate_key)
    if dim is None:
        dim = _empty_dim(inc, surrogate_key, VALIDITY_COLUMNS).select(*cols)
    history = dim.where(~F.col("is_current")).select(*cols)
    current = dim.where(F.col("is_current")).select(*cols)

    joined = current.alias("c").join(inc.alias("i"), F.col(f"c.{key}") == F.col(f"i.{key}"), "full_outer")
    has_c, has_i = F.col(f"c.{key}").isNotNull(), F.col(f"i.{key}").isNotNull()
    version = has_c & has_i & new_version("c", "i")

    kept_or_expired = joined.where(has_c).select(
        *[F.col(f"c.{c}") for c in [surrogate_key, key, *attributes, "start_date"]],
        F.when(version, as_of).otherwise(F.col("c.end_date")).alias("end_date"),
        F.when(version, F.lit(False)).otherwise(F.col("c.is_current")).alias("is_current"),
        F.col("c.record_created_date"),
        F.when(version, as_of).otherwise(F.col("c.record_modified_date")).alias("record_modified_date"),
    )
    inserts = joined.where(has_i & (~has_c | version)).select(
        *[F.col(f"i.{c}") for c in [key, *attributes]],
        as_of.alias("start_date"), F.lit(None).cast("timestamp_ntz").alias("end_date"),
        F.lit(True).alias("is_current"), as_of.alias("record_created_date"),
        as_of.alias("record_modified_date"),
    )
    keyed = assign_keys(inserts, [key], surrogate_key, start_after=start).select(*cols)
    return history.unionByName(kept_or_expired.select(*cols)).unionByName(keyed)


def scd1_apply(dim: DataFrame | None, incoming: DataFrame, *, key: str, surrogate_key: str,
               attributes: list[str], as_of: Column | None = None, validity: bool = False,
               start_after: int | None = None) -> DataFrame:
    """Apply one batch to a Type 1 dimension: overwrite in place, insert new keys.

    The incoming row wins, NULLs included; an existing row keeps its surrogate
    key (and ``start_date`` when ``validity``). Rows absent from the batch stay.
    New keys follow the greatest existing key in ascending business-key order.
    """
    extra = ["start_date", "end_date", "is_current"] if validity else []
    cols = [surrogate_key, key, *attributes, *extra]
    inc = incoming.select(key, *attributes)
    start = start_after if start_after is not None else max_key(dim, surrogate_key)
    if dim is None:
        dim = _empty_dim(inc, surrogate_key, extra).select(*cols)
    joined = dim.select(*cols).alias("c").join(inc.alias("i"), F.col(f"c.{key}") == F.col(f"i.{key}"), "full_outer")
    has_c, has_i = F.col(f"c.{key}").isNotNull(), F.col(f"i.{key}").isNotNull()

    existing = joined.where(has_c).select(
        F.col(f"c.{surrogate_key}"), F.col(f"c.{key}"),
        *[F.when(has_i, F.col(f"i.{a}")).otherwise(F.col(f"c.{a}")).alias(a) for a in attributes],
        *[F.col(f"c.{c}") for c in extra],
    )
    new_rows = joined.where(has_i & ~has_c).select(F.col(f"i.{key}"), *[F.col(f"i.{a}") for a in attributes])
    if validity:
        new_rows = new_rows.select("*", as_of.alias("start_date"), F.lit(None).cast("timestamp_ntz").alias("end_date"),
                                   F.lit(True).alias("is_current"))
    keyed = assign_keys(new_rows, [key], surrogate_key, start_after=start).select(*cols)
    return existing.select(*cols).unionByName(keyed)
