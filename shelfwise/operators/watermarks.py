"""Extract watermarks: the greatest source value loaded per source table.

The state is one row per source: table, column, value rendered as text, its
type ('timestamp' or 'date') and when it last moved. A mark advances to the
greatest value of a written batch, never backwards; an empty batch or a batch
of an unknown source changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import ts

STATE_SCHEMA = ("source_table string, watermark_column string, watermark_value string, value_type string, "
                "last_update_date timestamp_ntz")
MAXIMA_SCHEMA = "source_table string, batch_max timestamp_ntz"


def seed_state(spark: SparkSession, marks: list[tuple[str, str, str, str, dt.datetime]]) -> DataFrame:
    return spark.createDataFrame(marks, STATE_SCHEMA)


def parse_value(value: Column, value_type: Column) -> Column:
    """The typed mark as a timestamp (dates at midnight) for comparison."""
    return F.when(value_type == "date", F.to_date(value).cast("timestamp_ntz")).otherwise(F.to_timestamp_ntz(value))


def render_value(value: Column, value_type: Column) -> Column:
    return F.when(value_type == "date", F.date_format(value, "yyyy-MM-dd")).otherwise(
        F.date_format(value, "yyyy-MM-dd HH:mm:ss"))


def batch_maximum(batch: DataFrame, source_table: str, column: str) -> DataFrame:
    """One row: the source and the greatest value of ``column`` in the batch (NULL when empty)."""
    return batch.agg(F.max(F.col(column).cast("timestamp_ntz")).alias("batch_max")).select(
        F.lit(source_table).alias("source_table"), "batch_max")


def high_watermark(batch: DataFrame, column: str, floor: dt.datetime = dt.datetime(1900, 1, 1)) -> DataFrame:
    """One row: the greatest value of ``column``, or ``floor`` when there are no rows."""
    return batch.agg(F.coalesce(F.max(F.col(column).cast("timestamp_ntz")), ts(floor))
                     .alias("high_watermark"))


def advance_watermarks(state: DataFrame, maxima: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Move each mark to the greater of itself and its batch maximum; unknown sources are ignored."""
    per_source = maxima.groupBy("source_table").agg(F.max("batch_max").alias("batch_max"))
    joined = state.join(F.broadcast(per_source), "source_table", "left")
    old = parse_value(F.col("watermark_value"), F.col("value_type"))
    new = F.greatest(old, F.coalesce(F.col("batch_max"), old))
    moved = new > old
    return joined.select(
        "source_table", "watermark_column",
        F.when(moved, render_value(new, F.col("value_type"))).otherwise(F.col("watermark_value")).alias("watermark_value"),
        "value_type",
        F.when(moved, ts(as_of)).otherwise(F.col("last_update_date")).alias("last_update_date"))
