"""The whole nightly warehouse run as one restartable job.

A night takes what landed since the extract log says that the last one ended, and
nothing that landed later, so nights can be run one after another or caught up.

Steps run in dependency order: open the batch, extract the five sources into
staging, cleanse customers, load dimensions, sales and inventory facts,
summaries and audit data, advance the watermarks, close the batch. It is plain
composition of the jobs in this package; there is no scheduler.

Every step writes through ``Warehouse`` commits and records itself as done in
the ``run_steps`` table. A rerun of the same night (same ``as_of``) skips the
steps already done and redoes the rest; a step that failed before its commit
left nothing visible, so the rerun ends in the same state as a clean run.
"""

from __future__ import annotations

import datetime as dt
import getpass
import socket
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import cleansing
from shelfwise.functions.dates import literal, ts
from shelfwise.operators.lookups import lookup
from shelfwise.operators.reconcile import profile_columns
from shelfwise.operators.watermarks import advance_watermarks, batch_maximum, seed_state
from shelfwise.plans import calendar as cal
from shelfwise.plans.customers import clean_extract, customer_issue_log, extract_of
from shelfwise.plans.dimensions import DimensionLoader, supplier_candidates
from shelfwise.plans.extracts import SEED_MARKS, convert_inventory, last_extract_times, log_extract
from shelfwise.plans.inventory import build_inventory_facts, stock_totals
from shelfwise.plans.orders import parse_orders
from shelfwise.plans.sales import NULL_CUSTOMER_SPREAD, UNKNOWN_CUSTOMER, Dimensions, loaded_dimensions, merge_sales, read_facts
from shelfwise.plans.summaries import refresh_sales_summaries
from shelfwise.session import new_run_dir
from shelfwise.sinks.warehouse import Warehouse, batch_id
from shelfwise.sources.tables import CRM_COLUMNS, INVENTORY_COLUMNS, POS_SALES_COLUMNS, Sources


class StepFailed(RuntimeError):
    """Raised on purpose to stop a run after a given step (used to exercise restarts)."""


class NightlyLoad:
    """One night of the warehouse, from landed sources to summaries and audit data."""

    def __init__(self, spark: SparkSession, src: Sources, wh: Warehouse, as_of: dt.datetime):
        self.spark, self.src, self.wh, self.as_of = spark, src, wh, as_of
        self.batch = batch_id(as_of)
        self.loader = DimensionLoader(wh, spark)

    # -- bookkeeping -----------------------------------------------------------------
    def done_steps(self) -> set[str]:
        steps = self.wh.read("run_steps", keep_batch=True)
        if steps is None:
            return set()
        return {r["step"] for r in steps.where(F.col("batch").cast("string").startswith(self.batch + "-")).collect()}

    def event(self, kind: str, rows: int | None = None, message: str | None = None) -> None:
        values = [(self.batch, "string", "execution_id"), ("nightly_warehouse_load", "string", "package_name"),
                  (kind, "string", "event_type"), (dt.datetime.now(), "timestamp_ntz", "event_time"),
                  (rows, "bigint", "rows_processed"), (message, "string", "message"),
                  (socket.gethostname(), "string", "server_name"), (getpass.getuser(), "string", "user_name")]
        row = self.spark.range(1).select(*[literal(v, t).alias(n) for v, t, n in values])
        self.wh.write(row, "run_events", f"{self.batch}-{kind}-{dt.datetime.now():%H%M%S%f}", count=False)

    @cached_property
    def last_extracts(self) -> dict[str, dt.datetime]:
        """When the last extract before this night ended, per source system."""
        log = self.wh.read("extract_log")
        return {} if log is None else dict(map(tuple, last_extract_times(log.where(F.col("extract_date") < ts(self.as_of))).collect()))

    def landed(self, rows: DataFrame, landed_at: str, source: str) -> DataFrame:
        """The rows that landed after the last extract of ``source``, up to this night."""
        since = self.last_extracts.get(source)
        rows = rows.where(F.col(landed_at) <= ts(self.as_of))
        return rows if since is None else rows.where(F.col(landed_at) > ts(since))

    @cached_property
    def crm_nights(self) -> list[dt.datetime]:
        """The full customer extracts not yet loaded: one a night, more after missed nights."""
        stamps = self.landed(self.src.crm_customers, "extract_timestamp", "CRM").select("extract_timestamp").distinct()
        found = sorted(r[0] for r in stamps.collect())
        # The first night creates the customer tables, even if no extract has landed.
        return found if found or self.last_extracts.get("CRM") else [self.as_of]

    # -- steps -----------------------------------------------------------------------
    def extract_pos(self) -> int:
        """Stage sales by when they landed, so that late ones are not lost."""
        rows = self.landed(self.src.pos_sales, "recorded_at", "POS").select(
            *POS_SALES_COLUMNS, "recorded_at", ts(self.as_of).alias("extract_date"), F.lit("POS").alias("source_system"))
        n = self.wh.write(rows, "pos_staging", self.batch)
        log_extract(self.wh, "POS", self.as_of, n)
        return n

    def extract_crm(self) -> int:
        n = sum(self.wh.write(extract_of(self.src.crm_customers, night).select(*CRM_COLUMNS), "crm_staging", batch_id(night))
                for night in self.crm_nights)
        log_extract(self.wh, "CRM", self.as_of, n)
        return n

    def extract_inventory(self) -> int:
        converted = convert_inventory(self.landed(self.src.inventory_snapshots, "extract_date", "Inventory"))
        self.wh.write(converted.where(F.size("failed_columns") > 0), "inventory_rejects", self.batch)
        n = self.wh.write(converted.where(F.size("failed_columns") == 0).drop("failed_columns"),
                          "inventory_staging", self.batch)
        log_extract(self.wh, "Inventory", self.as_of, n)
        return n

    def extract_supplier_prices(self) -> int:
        quotes = self.landed(supplier_candidates(self.src.supplier_prices), "extract_date", "SupplierFiles")
        n = self.wh.write(quotes, "supplier_pricing_staging", self.batch)
        log_extract(self.wh, "SupplierFiles", self.as_of, n)
        return n

    def extract_orders(self) -> int:
        rows, rejects = parse_orders(self.landed(self.src.order_payloads, "received_at", "Ecommerce"))
        self.wh.write(rejects, "order_payload_rejects", self.batch)
        n = self.wh.write(rows, "orders_staging", self.batch)
        log_extract(self.wh, "Ecommerce", self.as_of, n)
        return n

    def cleanse_customers(self) -> int:
        n = 0
        for night in self.crm_nights:
            clean, marked = clean_extract(self.wh.read_batch("crm_staging", batch_id(night)), night)
            self.wh.write(customer_issue_log(marked, self.as_of), "dq_issue_log", batch_id(night))
            n += self.wh.write(clean, "crm_clean_staging", batch_id(night))
        return n

    def load_customers(self) -> None:
        """Apply the active customers of cleansed staging, night by night."""
        for night in self.crm_nights:
            active = self.wh.read_batch("crm_clean_staging", batch_id(night)).where("is_active")
            named = active.withColumn("full_name", cleansing.full_name(F.col("first_name"), F.col("last_name")))
            self.loader.customer_night(named, night)

    def load_dimensions(self) -> int:
        """Load the four dimensions side by side; they read different sources and write different tables."""
        stores, catalog = (t.where(F.col("updated_at") <= ts(self.as_of)) for t in (self.src.store_master, self.src.product_catalog))
        loads = [
            lambda: self.loader.date_dim(self.src.holiday_calendar), lambda: self.loader.store_dim(stores, self.as_of),
            lambda: self.loader.product_dim(catalog, self.wh.read("supplier_pricing_staging"), (self.as_of,), self.as_of.date()),
            self.load_customers,
        ]
        with ThreadPoolExecutor(max_workers=len(loads)) as pool:
            for load in [pool.submit(x) for x in loads]:
                load.result()
        return self.wh.batches("dim_store")[-1]["row_count"]

    def dims(self) -> Dimensions:
        return loaded_dimensions(self.wh)

    def load_sales(self) -> int:
        return merge_sales(self.wh, self.wh.read_batch("pos_staging", self.batch), self.dims(), self.as_of)["facts"]

    def load_inventory(self) -> int:
        """Replace the snapshot dates of which stock landed, with all staged stock of those dates."""
        dates = self.wh.read_batch("inventory_staging", self.batch).select("snapshot_date").distinct()
        staged = self.wh.read("inventory_staging").join(F.broadcast(dates), "snapshot_date", "left_semi")
        facts, rejects = build_inventory_facts(staged.select(*INVENTORY_COLUMNS), self.dims(), self.wh, self.as_of)
        self.wh.write(rejects, "inventory_fact_rejects", self.batch)
        return self.wh.write(facts.repartitionByRange("snapshot_date", "store_key", "product_key"),
                             "fact_inventory", self.batch, partition_by=["snapshot_date"])

    def summaries(self) -> int:
        stock = stock_totals(self.wh.read_batch("fact_inventory", self.batch))
        self.wh.write(stock, "inventory_summary", self.batch, partition_by=["snapshot_date"])
        return refresh_sales_summaries(self.wh, self.dims(), self.as_of)

    def audit(self) -> int:
        staged = self.wh.read_batch("pos_staging", self.batch)
        return self.wh.write(profile_columns(staged.select(*POS_SALES_COLUMNS, "recorded_at")),
                             "table_statistics", self.batch)

    def advance_watermarks(self) -> int:
        state = self.wh.read("watermarks", latest_only=True, before=self.batch)
        if state is None:
            state = seed_state(self.spark, [(t, c, "1900-01-01 00:00:00" if k == "timestamp" else "1900-01-01", k,
                                            cal.WATERMARK_FLOOR) for t, c, _, k, _ in SEED_MARKS])
        maxima = batch_maximum(self.wh.read_batch("pos_staging", self.batch), "pos_sales", "transaction_date").unionByName(
            batch_maximum(self.wh.read_batch("inventory_staging", self.batch), "inventory_snapshots", "snapshot_date"))
        for night in self.crm_nights[-1:]:
            crm = self.wh.read_batch("crm_staging", batch_id(night))
            maxima = maxima.unionByName(batch_maximum(crm, "crm_customers", "last_modified_date"))
        return self.wh.write(advance_watermarks(state, maxima, self.as_of), "watermarks", self.batch)

    # Steps in dependency order; the steps of one stage read different inputs and write different
    # tables, so they run side by side.
    STAGES = [
        ["extract_pos", "extract_crm", "extract_inventory", "extract_supplier_prices", "extract_orders"],
        ["cleanse_customers"],
        ["load_dimensions"],
        ["load_sales"],
        ["load_inventory", "audit"],
        ["summaries"],
        ["advance_watermarks"],
    ]
    STEPS = [step for stage in STAGES for step in stage]

    def _run_step(self, name: str) -> int:
        """Run one step and record it as done for this night."""
        step: Callable[[], int] = getattr(self, name)
        rows = step()
        marker = self.spark.range(1).select(F.lit(name).alias("step"), F.lit(rows).cast("bigint").alias("rows"),
                                            ts(dt.datetime.now()).alias("finished_at"))
        self.wh.write(marker, "run_steps", f"{self.batch}-{self.STEPS.index(name):02d}-{name}", count=False)
        return rows

    def run(self, fail_after: str | None = None) -> DataFrame:
        """Run the steps not yet done for this night; returns rows written per step."""
        done = self.done_steps()
        finished = done.issuperset(self.STEPS)
        if not done:
            self.event("start")
        self.last_extracts, self.crm_nights  # read once, before steps run side by side
        for stage in self.STAGES:
            todo = [name for name in stage if name not in done]
            with ThreadPoolExecutor(max_workers=max(1, len(todo))) as pool:
                list(pool.map(self._run_step, todo))
            done.update(todo)
            if fail_after in stage:
                self.event("fail", message=f"stopped after {fail_after}")
                raise StepFailed(fail_after)
        steps = self.wh.read("run_steps", keep_batch=True).where(F.col("batch").cast("string").startswith(self.batch + "-"))
        if not finished:
            self.event("end", rows=int(steps.agg(F.sum("rows")).first()[0] or 0))
        return steps.groupBy("step").agg(F.max("rows").alias("rows")).select("step", "rows")


def nightly_warehouse_load(spark: SparkSession, tables_dir: str, as_of: dt.datetime = cal.QUARTER_LOAD) -> DataFrame:
    """The quarter-end nightly run over the raw tables, into a fresh warehouse."""
    wh = Warehouse(spark, new_run_dir(spark, "nightly"), fresh=True)
    return NightlyLoad(spark, Sources(spark, tables_dir), wh, as_of).run()


def sales_with_ids(wh: Warehouse, dims: Dimensions) -> DataFrame:
    """Loaded sales with the ids behind their keys and the start of the customer version that they were loaded with."""
    known = F.when(F.col("customer_key") != UNKNOWN_CUSTOMER, F.col("customer_key"))
    versions = dims.customer.select(F.col("customer_key").alias("version"), "customer_id", F.col("start_date").alias("customer_start"))
    facts = lookup(read_facts(wh), versions, known, "version", ["customer_id", "customer_start"],
                   null_spread=NULL_CUSTOMER_SPREAD, spread_by="transaction_id")
    return (facts.join(dims.store.select("store_key", "store_id"), "store_key").join(dims.product.select("product_key", "product_id"), "product_key")
            .select("transaction_id", "load_date", "store_id", "product_id", "customer_id", "customer_start", "quantity", "net_revenue", "cost"))


def warehouse_successive_nights(spark: SparkSession, tables_dir: str, nights=cal.LOAD_NIGHTS) -> DataFrame:
    """The loaded sales after several nightly runs, each on what had landed by then."""
    wh = Warehouse(spark, new_run_dir(spark, "successive-nights"), fresh=True)
    for as_of in nights:
        night = NightlyLoad(spark, Sources(spark, tables_dir), wh, as_of)
        night.run()
    return sales_with_ids(wh, night.dims())
