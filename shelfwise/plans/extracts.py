"""Source extracts into staging: incremental POS sales, inventory snapshots, watermarks.

Staging tables are written one batch per extract; a rerun of a batch replaces
it (see ``Warehouse``). The POS extract is incremental: it takes the rows whose
sale time is strictly after the saved watermark and that had landed by the
extract time, and the watermark moves only after the batch is committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.functions.dates import literal, ts
from shelfwise.operators.watermarks import advance_watermarks, batch_maximum, seed_state
from shelfwise.plans import calendar as cal
from shelfwise.plans.customers import extract_of
from shelfwise.session import new_run_dir
from shelfwise.sinks.warehouse import Warehouse, batch_id
from shelfwise.sources.tables import INVENTORY_COLUMNS, POS_SALES_COLUMNS, Sources

INVENTORY_COUNTS = ["quantity_on_hand", "quantity_on_order", "reorder_point"]


def pos_rows_since(sales: DataFrame, since: dt.datetime, as_of: dt.datetime,
                   look_back: dt.timedelta | None = None, last_extract: dt.datetime | None = None) -> DataFrame:
    """Rows landed by ``as_of`` with a sale time strictly after ``since``; repeats are kept.

    ``look_back`` also takes sales from so long before ``since`` that landed late. Those that landed by
    ``last_extract``, when the extract before ended, have had their turn and are left out.
    """
    landed = F.col("recorded_at") <= ts(as_of)
    if look_back is not None:
        since -= look_back
        landed = landed & (F.col("recorded_at") > ts(last_extract)) if last_extract else landed
    return sales.where(landed & (F.col("transaction_date") > ts(since)))


def log_extract(wh: Warehouse, source: str, as_of: dt.datetime, rows: int, status: str = "Success") -> None:
    values = [(source, "string", "source_system"), (as_of, "timestamp_ntz", "extract_date"),
              (rows, "bigint", "row_count"), (status, "string", "extract_status"),
              (batch_id(as_of), "string", "batch_id")]
    log = wh.spark.range(1).select(*[literal(v, t).alias(n) for v, t, n in values])
    wh.write(log, "extract_log", batch_id(as_of) + "-" + source, count=False)


def last_extract_times(extract_log: DataFrame) -> DataFrame:
    """The latest logged successful extract per source system."""
    return (extract_log.where(F.col("extract_status") == "Success").groupBy("source_system")
            .agg(F.max("extract_date").alias("last_extract_date")))


def stage_pos_batch(wh: Warehouse, sales: DataFrame, since: dt.datetime, as_of: dt.datetime,
                    source_system: str = "POS", table: str = "pos_staging") -> tuple[int, dt.datetime]:
    """Stage one incremental POS batch; returns (rows, new watermark), observed on the write itself."""
    rows = pos_rows_since(sales, since, as_of).select(
        *POS_SALES_COLUMNS, ts(as_of).alias("extract_date"), F.lit(source_system).alias("source_system"))
    obs = Observation(f"pos{batch_id(as_of)}")
    observed = rows.observe(obs, F.count(F.lit(1)).alias("n"), F.max("transaction_date").alias("mx"))
    path_note = None
    n = wh.write(observed, table, batch_id(as_of), note=path_note)
    mx = obs.get.get("mx")
    new_mark = max(since, mx) if mx is not None else since
    return n, new_mark


def extract_pos_sales_incremental(spark: SparkSession, tables_dir: str,
                                  since: dt.datetime = dt.datetime(2024, 3, 1),
                                  as_of: dt.datetime = cal.QUARTER_EXTRACT) -> DataFrame:
    """Stage POS sales newer than the watermark, log the count, then advance the watermark."""
    src = Sources(spark, tables_dir)
    wh = Warehouse(spark, new_run_dir(spark, "pos-incremental"), fresh=True)
    n, mark = stage_pos_batch(wh, src.pos_sales, since, as_of)
    log_extract(wh, "POS", as_of, n)
    state = seed_state(spark, [("pos_sales", "transaction_date", since.strftime("%Y-%m-%d %H:%M:%S"), "timestamp",
                                since)])
    maxima = spark.createDataFrame([("pos_sales", mark)], "source_table string, batch_max timestamp_ntz")
    wh.write(advance_watermarks(state, maxima, as_of), "watermarks", batch_id(as_of))
    return wh.read("pos_staging").select(*POS_SALES_COLUMNS, "extract_date", "source_system")


# -- nightly replay -------------------------------------------------------------------
class NightlyPosExtract:
    """The nightly POS extract with its watermark persisted after each night's write.

    The watermark of a night is the note of its committed staging batch, so the
    state and the data are committed together. A (re)started run resumes after
    the last committed night; a rerun of a night starts from the watermark left
    by the night before it, so it stages the same rows and replaces its batch.
    """

    TABLE = "pos_nightly_staging"

    def __init__(self, wh: Warehouse, sales: DataFrame, floor: dt.datetime = cal.WATERMARK_FLOOR, look_back: dt.timedelta | None = None):
        self.wh, self.look_back = wh, look_back
        self.sales = sales.select(*POS_SALES_COLUMNS, "recorded_at")
        self.floor = floor

    def watermark_before(self, night: dt.datetime) -> dt.datetime:
        info = self.wh.latest_batch_info(self.TABLE, before=batch_id(night))
        return dt.datetime.fromisoformat(info["note"]) if info else self.floor

    def done(self) -> set[str]:
        return {b["batch_id"] for b in self.wh.batches(self.TABLE)}

    def run_night(self, night: dt.datetime) -> None:
        since = self.watermark_before(night)
        before = self.wh.latest_batch_info(self.TABLE, before=batch_id(night))
        last = dt.datetime.strptime(before["batch_id"], "%Y%m%dT%H%M%S") if before else None
        rows = pos_rows_since(self.sales, since, night, self.look_back, last).select(*POS_SALES_COLUMNS, ts(night).alias("extract_date"))
        obs = Observation(f"night{batch_id(night)}")
        path = f"{self.wh.root}/{self.TABLE}/batch={batch_id(night)}/attempt={dt.datetime.now():%H%M%S%f}"
        rows.observe(obs, F.count(F.lit(1)).alias("n"), F.max("transaction_date").alias("mx")).write.parquet(path)
        mx = obs.get.get("mx")
        mark = max(since, mx) if mx is not None else since
        self.wh.commit(self.TABLE, batch_id(night), path, int(obs.get["n"]), mark.isoformat())

    def run(self, nights: list[dt.datetime], stop_after: dt.datetime | None = None) -> None:
        """Run the nights not yet committed, in order; stop after ``stop_after`` when given."""
        done = self.done()
        for night in nights:
            if batch_id(night) in done:
                continue
            self.run_night(night)
            if stop_after is not None and night >= stop_after:
                return

    def staged(self) -> DataFrame | None:
        return self.wh.read(self.TABLE)


def nightly_pos_extract_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every night of the quarter from a fresh watermark, stopped midway and restarted from saved state."""
    sales = Sources(spark, tables_dir).pos_sales
    root = new_run_dir(spark, "pos-replay")
    nights = cal.nights(cal.REPLAY_FIRST_NIGHT, cal.REPLAY_LAST_NIGHT)
    NightlyPosExtract(Warehouse(spark, root), sales).run(nights, stop_after=cal.REPLAY_STOP_AFTER)
    # A new process picks up the saved state from storage and finishes the remaining nights.
    resumed = NightlyPosExtract(Warehouse(spark, root), sales)
    resumed.run(nights)
    return resumed.staged().select(*POS_SALES_COLUMNS, "extract_date")


def landed_by_night(sales: DataFrame, nights: list[dt.datetime],
                    floor: dt.datetime = cal.WATERMARK_FLOOR) -> tuple[DataFrame, DataFrame]:
    """(landed sales with their ``night`` and the watermark before it, the watermark before each night).

    The watermark after night n is the greatest sale time among rows landed by
    n (or the floor), because each night moves it to the greatest staged time
    and every unstaged landed row lies at or below it. A row is staged on the
    first night at or after its landing time, when its sale time exceeds the
    watermark left by the night before. Nights are few (one per day), so the
    per-night table is small and broadcast.
    """
    spark = sales.sparkSession
    night_rows = spark.createDataFrame([(n,) for n in nights], "night timestamp_ntz")
    first, last = nights[0], nights[-1]
    # The first night at or after landing: nights fall daily at the same time of day.
    offset = dt.timedelta(hours=first.hour, minutes=first.minute, seconds=first.second)
    shifted = F.col("recorded_at") - F.expr(f"INTERVAL {int(offset.total_seconds())} SECONDS")
    night_of = F.when(shifted == F.date_trunc("day", shifted), shifted).otherwise(
        F.date_trunc("day", shifted) + F.expr("INTERVAL 1 DAY")) + F.expr(f"INTERVAL {int(offset.total_seconds())} SECONDS")
    landed = (sales.select(*POS_SALES_COLUMNS, "recorded_at")
              .withColumn("night", F.greatest(night_of.cast("timestamp_ntz"), ts(first)))
              .where(F.col("night") <= ts(last)))
    per_night = landed.groupBy("night").agg(F.max("transaction_date").alias("mx"))
    w = Window.orderBy("night").rowsBetween(Window.unboundedPreceding, -1)
    # One row per night: a bounded table, so its running maximum runs in one small task.
    marks = (night_rows.join(per_night, "night", "left")
             .select("night", F.coalesce(F.max("mx").over(w), ts(floor)).alias("mark_before")))
    marks = marks.withColumn("mark_before", F.greatest("mark_before", ts(floor)))
    return landed.join(F.broadcast(marks), "night"), marks


def catch_up_pos_extract(sales: DataFrame, nights: list[dt.datetime],
                         floor: dt.datetime = cal.WATERMARK_FLOOR) -> DataFrame:
    """What the nightly extract stages over ``nights``, computed in one set-based job."""
    landed, _ = landed_by_night(sales, nights, floor)
    return (landed.where(F.col("transaction_date") > F.col("mark_before"))
            .select(*POS_SALES_COLUMNS, F.col("night").alias("extract_date")))


def unstaged_sales(sales: DataFrame, nights: list[dt.datetime], floor: dt.datetime = cal.WATERMARK_FLOOR) -> DataFrame:
    """Per night, what had landed and the nightly extract left out, as it never looks back past its watermark.

    A transaction that no night stages is lost on the night its first row landed.
    An unstaged row of a transaction of which another row is staged is a lost
    correction. Repeats of a row count once.
    """
    landed, marks = landed_by_night(sales, nights, floor)
    staged = F.col("transaction_date") > F.col("mark_before")
    by_night = (landed.dropDuplicates(["transaction_id", "recorded_at"]).groupBy("transaction_id", "night")
                .agg(F.bool_or(staged).alias("staged"), F.count_if(~staged).alias("unstaged"),
                     F.min_by("total_amount", "recorded_at").alias("first_amount")))
    own = Window.partitionBy("transaction_id")
    lost = ~F.col("ever_staged") & (F.col("night") == F.col("first_night"))
    counts = (by_night.select("*", F.max("staged").over(own).alias("ever_staged"), F.min("night").over(own).alias("first_night"))
              .groupBy("night").agg(F.count_if(lost).alias("lost_sales"), F.sum(F.when(lost, F.col("first_amount"))).alias("lost_amount"),
                                    F.sum(F.when(F.col("ever_staged"), F.col("unstaged"))).alias("lost_corrections")))
    return marks.join(counts, "night", "left").select(
        F.col("night").alias("extract_date"), F.col("mark_before").alias("watermark"),
        F.coalesce("lost_sales", F.lit(0)).cast("bigint").alias("lost_sales"),
        money.to_money(F.coalesce("lost_amount", F.lit(0))).alias("lost_amount"),
        F.coalesce("lost_corrections", F.lit(0)).cast("bigint").alias("lost_corrections"))


def late_sales_extract_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales that the quarter's nightly extracts left unstaged, per night."""
    return unstaged_sales(Sources(spark, tables_dir).pos_sales, cal.nights(cal.REPLAY_FIRST_NIGHT, cal.REPLAY_LAST_NIGHT))


# -- inventory -----------------------------------------------------------------------
def convert_inventory(rows: DataFrame) -> DataFrame:
    """Counts converted to int; ``failed_columns`` lists counts that are set but do not fit an int."""
    converted = rows.select(*[F.col(c).try_cast("int").alias(c) if c in INVENTORY_COUNTS else F.col(c)
                              for c in INVENTORY_COLUMNS],
                            F.array_compact(F.array(*[
                                F.when(F.col(c).isNotNull() & F.col(c).try_cast("int").isNull(), F.lit(c))
                                for c in INVENTORY_COUNTS])).alias("failed_columns"))
    return converted


def extract_inventory_snapshot(spark: SparkSession, tables_dir: str,
                               snapshot_day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """One day's stock counts converted to int and staged; unconvertible rows are rejected by column."""
    src = Sources(spark, tables_dir)
    wh = Warehouse(spark, new_run_dir(spark, "inventory-extract"), fresh=True)
    day_rows = src.inventory_snapshots.where(F.col("snapshot_date") == F.lit(snapshot_day))
    converted = convert_inventory(day_rows)
    batch = batch_id(snapshot_day)
    wh.write(converted.where(F.size("failed_columns") > 0).select(
        *INVENTORY_COLUMNS, F.array_join("failed_columns", ",").alias("reject_columns")), "inventory_rejects", batch)
    wh.write(converted.where(F.size("failed_columns") == 0).drop("failed_columns"), "inventory_staging", batch)
    out = wh.read("inventory_staging")
    return out.select(*INVENTORY_COLUMNS) if out is not None else converted.limit(0).drop("failed_columns")


# -- watermarks ------------------------------------------------------------------------
SEED_MARKS = [
    ("pos_sales", "transaction_date", "2024-01-01 00:00:00", "timestamp", dt.datetime(2024, 1, 1)),
    ("inventory_snapshots", "snapshot_date", "2024-01-01", "date", dt.datetime(2024, 1, 1)),
    ("crm_customers", "last_modified_date", "2024-01-01 00:00:00", "timestamp", dt.datetime(2024, 1, 1)),
]


def advance_watermarks_job(spark: SparkSession, tables_dir: str, as_of: dt.datetime = cal.QUARTER_EXTRACT) -> DataFrame:
    """Stage the night's batches, then advance the per-source watermarks past them."""
    src = Sources(spark, tables_dir)
    wh = Warehouse(spark, new_run_dir(spark, "watermarks"), fresh=True)
    batch = batch_id(as_of)
    wh.write(src.pos_sales.where(F.col("recorded_at") <= ts(as_of)), "pos_batch", batch)
    wh.write(src.inventory_snapshots, "inventory_batch", batch)
    wh.write(extract_of(src.crm_customers, cal.LAST_CRM_NIGHT), "crm_batch", batch)
    orders = src.order_payloads.select(F.col("received_at").alias("ts"))
    maxima = (batch_maximum(wh.read("pos_batch"), "pos_sales", "transaction_date")
              .unionByName(batch_maximum(wh.read("inventory_batch"), "inventory_snapshots", "snapshot_date"))
              .unionByName(batch_maximum(wh.read("crm_batch"), "crm_customers", "last_modified_date"))
              .unionByName(batch_maximum(orders, "web_orders", "ts")))
    state = seed_state(spark, SEED_MARKS)
    wh.write(advance_watermarks(state, maxima, as_of), "watermarks", batch)
    return wh.read("watermarks", latest_only=True)


def pos_extract_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the nightly POS extract stages over the quarter's nights, in one set-based job."""
    nights = cal.nights(cal.REPLAY_FIRST_NIGHT, cal.REPLAY_LAST_NIGHT)
    return catch_up_pos_extract(Sources(spark, tables_dir).pos_sales, nights)
