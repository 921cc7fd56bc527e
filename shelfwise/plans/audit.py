"""Audit data: run history from package events, reliability, table statistics, late sales, reconciliation.

Package runs report append-only events (start, progress, end, fail). Folding
them per run is one aggregation whose functions (min, max_by, any) ignore
repeated deliveries, so the same fold serves the batch job and the stream.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.functions.dates import floor_seconds_between
from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.reconcile import checksum, compare_fingerprinted, profile_columns, with_fingerprint
from shelfwise.plans import calendar as cal
from shelfwise.plans.extracts import catch_up_pos_extract
from shelfwise.session import new_run_dir
from shelfwise.sinks.warehouse import Warehouse, batch_id
from shelfwise.sources.tables import POS_SALES_COLUMNS, Sources

RUN_HISTORY_COLUMNS = ["execution_id", "package_name", "start_time", "end_time", "status", "rows_processed",
                       "error_message", "duration_seconds", "server_name", "user_name"]


def run_event_aggregates() -> list[Column]:
    """Aggregates of one run's events; each gives the same value however often an event repeats."""
    is_start = F.col("event_type") == "start"
    closing = F.col("event_type").isin("end", "fail")
    is_fail = F.col("event_type") == "fail"
    by_time = F.struct("event_time", "event_id")
    return [
        F.max("package_name").alias("package_name"),
        F.min(F.when(is_start, F.col("event_time"))).alias("start_time"),
        F.max_by(F.struct("event_time", "rows_processed"), F.when(closing, by_time)).alias("closing"),
        F.max(is_fail).alias("any_fail"),
        F.max(F.col("event_type") == "end").alias("any_end"),
        F.max_by("message", F.when(is_fail, by_time)).alias("error_message"),
        F.min_by(F.struct("server_name", "user_name"), F.when(is_start, by_time)).alias("starter"),
    ]


def run_history_from_aggregates(agg: DataFrame) -> DataFrame:
    status = F.when(F.col("any_fail"), "Failed").when(F.col("any_end"), "Success").otherwise("Running")
    return agg.select(
        "execution_id", "package_name", "start_time", F.col("closing.event_time").alias("end_time"),
        status.alias("status"),
        F.when(status == "Success", F.col("closing.rows_processed")).alias("rows_processed"),
        "error_message",
        floor_seconds_between(F.col("start_time"), F.col("closing.event_time")).alias("duration_seconds"),
        F.col("starter.server_name").alias("server_name"), F.col("starter.user_name").alias("user_name"))


def fold_run_events(events: DataFrame) -> DataFrame:
    """One history row per run: start, end, status, rows, error, duration, server and user."""
    return run_history_from_aggregates(events.groupBy("execution_id").agg(*run_event_aggregates()))


def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fold_run_events(Sources(spark, tables_dir).run_events)


def failure_rates(history: DataFrame) -> DataFrame:
    ok = F.col("status") == "Success"
    return history.groupBy("package_name").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("status") == "Failed").alias("failed"),
        F.count_if(F.col("status") == "Running").alias("running"),
        (F.count_if(F.col("status") == "Failed") / F.count(F.lit(1))).cast("double").alias("failure_rate"),
        F.avg(F.when(ok, F.col("duration_seconds"))).cast("double").alias("avg_duration_seconds"),
        F.coalesce(F.sum(F.when(ok, F.col("rows_processed"))), F.lit(0)).cast("bigint").alias("total_rows"))


def package_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failure_rates(run_history(spark, tables_dir))


def table_statistics_pos_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of the sales table, stored with the load's batch."""
    stats = profile_columns(Sources(spark, tables_dir).pos_sales)
    wh = Warehouse(spark, new_run_dir(spark, "table-stats"), fresh=True)
    wh.write(stats.withColumn("table_name", F.lit("pos_sales")), "table_statistics", batch_id(cal.QUARTER_LOAD))
    return wh.read("table_statistics").drop("table_name")


def late_arriving_sales(sales: DataFrame) -> DataFrame:
    """Lines that landed after the night's extract for their sale day (02:00 the next day), per store and day."""
    cutoff = F.to_date("transaction_date").cast("timestamp_ntz") + F.expr("INTERVAL 26 HOURS")
    # Lateness is a property of the row, so late lines are picked first and only they are deduplicated.
    lines = sales.withColumn("cutoff", cutoff).where(F.col("recorded_at") > F.col("cutoff")).distinct()
    return (lines.groupBy("store_id", F.to_date("transaction_date").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("late_lines"), money.money_sum(F.col("total_amount")).alias("late_total_amount"),
                 F.max(floor_seconds_between(F.col("cutoff"), F.col("recorded_at"))).alias("max_delay_seconds")))


def late_arriving_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arriving_sales(Sources(spark, tables_dir).pos_sales)


def reconcile_incremental_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nightly incremental extracts of the quarter against a full read of the source."""
    sales = Sources(spark, tables_dir).pos_sales
    left = latest_per_key(sales, ["transaction_id"], "recorded_at")
    staged = catch_up_pos_extract(sales, cal.nights(cal.REPLAY_FIRST_NIGHT, cal.REPLAY_LAST_NIGHT))
    right = latest_per_key(staged, ["transaction_id"], "extract_date")
    key, *cols = POS_SALES_COLUMNS
    wh = Warehouse(spark, new_run_dir(spark, "reconcile"), fresh=True)
    batch = batch_id(cal.QUARTER_LOAD)
    # The report and each step of the comparison read both sides, which are shuffled and fingerprinted once.
    left, right = (with_fingerprint(side, POS_SALES_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK) for side in (left, right))
    try:
        report = (checksum(left).withColumn("side", F.lit("source"))
                  .unionByName(checksum(right).withColumn("side", F.lit("nightly_extracts"))))
        wh.write(report, "reconcile_report", batch)
        wh.write(compare_fingerprinted(left, right, key, cols), "reconcile_differences", batch)
    finally:
        left.unpersist()
        right.unpersist()
    return wh.read("reconcile_differences")
