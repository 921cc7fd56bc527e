"""Flat files for people: reject files named by run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_reject_file(rows: DataFrame, folder: str, run_date: dt.date, reason_col: str = "reason") -> str:
    """Write rejected rows with their reason as CSV under ``folder/run_date=yyyy-MM-dd``; a rerun replaces it.

    Complex values are rendered as text so every column fits a flat file.
    """
    path = f"{folder.rstrip('/')}/run_date={run_date:%Y-%m-%d}"
    flat = rows.select(*[F.col(f.name).cast("string").alias(f.name) if f.dataType.typeName() in ("array", "struct", "map")
                         else F.col(f.name) for f in rows.schema.fields])
    cols = [reason_col] + [c for c in flat.columns if c != reason_col] if reason_col in flat.columns else flat.columns
    flat.select(*cols).write.mode("overwrite").option("header", True).csv(path)
    return path
