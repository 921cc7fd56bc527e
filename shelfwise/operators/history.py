"""Checks on Type 2 histories: one current row per key, consistent flags, no empty ranges, overlaps or gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def validate_scd2(dim: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """One row per (key, surrogate key, issue) for every broken history; empty for a sound dimension.

    Ranges are [start_date, end_date), open when end_date is NULL. Versions of a
    key are ordered by start date, then surrogate key. A key's version count is
    small, so the per-key window stays small even for a hot key.
    """
    w = Window.partitionBy(key).orderBy("start_date", surrogate_key)
    v = dim.select(key, surrogate_key, "start_date", "end_date", "is_current",
                   F.lead("start_date").over(w).alias("next_start"),
                   F.lead(surrogate_key).over(w).alias("next_key"))
    has_next = F.col("next_key").isNotNull()
    per_version = F.array_compact(F.array(
        F.when(F.col("is_current") != F.col("end_date").isNull(), F.lit("flag_mismatch")),
        F.when(F.col("end_date") <= F.col("start_date"), F.lit("empty_range")),
        F.when(has_next & (F.col("end_date").isNull() | (F.col("end_date") > F.col("next_start"))), F.lit("overlap")),
        F.when(has_next & (F.col("end_date") < F.col("next_start")), F.lit("gap")),
    ))
    version_issues = v.select(key, surrogate_key, F.explode(per_version).alias("issue"))
    counts = (dim.groupBy(key).agg(F.count_if("is_current").alias("n_current"), F.min(surrogate_key).alias("k"))
              .where(F.col("n_current") != 1)
              .select(key, F.col("k").alias(surrogate_key), F.lit("current_count").alias("issue")))
    return version_issues.unionByName(counts).distinct()


def latest_expired_versions(dim: DataFrame, key: str) -> DataFrame:
    """Expired versions holding their key's greatest end date (ties kept)."""
    expired = dim.where(~F.col("is_current"))
    latest = expired.groupBy(key).agg(F.max("end_date").alias("__end"))
    return expired.join(latest, (expired[key] == latest[key]) & (expired["end_date"] == latest["__end"]), "left_semi")
