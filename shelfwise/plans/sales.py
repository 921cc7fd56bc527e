"""Sales fact loads: the insert-only merge and the 24-hour data-flow load.

Plan of the merge, per batch of staged sales:

1. ids already in the fact table are skipped (anti join with a table of loaded
   ids in buckets, which is read in place, without shuffling past loads; the ids
   of a load are put there when the next load asks for them);
2. date and store keys come from broadcast dimensions of fixed size; product
   and customer keys from shuffle joins (NULL customers are spread, not piled
   into one partition);
3. one shuffle into ranges of transaction ids leaves one row per id (latest
   ``recorded_at``) and puts the rows in the order of their keys;
4. rows failing a check become rejects with a reason, the rest facts with keys
   after the current maximum in transaction-id order;
5. facts are written from where they stand, partitioned by month and sorted by
   date and store in each file, and get revenue, discount, cost and profit in
   exact decimals on the way.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.functions.dates import month_label, ts
from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.keys import assign_keys, deal_in_order, max_key, number_rows
from shelfwise.operators.lookups import bounded_broadcast, lookup
from shelfwise.plans import calendar as cal
from shelfwise.plans.dimensions import DimensionLoader, load_all
from shelfwise.session import new_run_dir
from shelfwise.sinks.files import write_reject_file
from shelfwise.sinks.loaded_ids import LoadedIds
from shelfwise.sinks.warehouse import Warehouse, batch_id
from shelfwise.sources.tables import POS_SALES_COLUMNS, Sources

FACT_COLUMNS = ["sales_key", "date_key", "store_key", "product_key", "customer_key", "transaction_id", "quantity",
                "unit_price", "discount_percent", "discount_amount", "revenue", "cost", "gross_profit",
                "net_revenue", "transaction_date", "load_date"]
UNKNOWN_CUSTOMER = -1
# Buckets over which sales without a customer are spread in the customer lookup.
NULL_CUSTOMER_SPREAD = 64
# Facts that a task writes at least, so that small loads leave few files.
PART_FACTS = 50_000


@dataclass
class Dimensions:
    date: DataFrame
    store: DataFrame
    product: DataFrame
    customer: DataFrame  # every version
    store_rows: int | None = None  # known size of the store dimension, when its load recorded it

    @property
    def current_customers(self) -> DataFrame:
        return self.customer.where("is_current")

    @property
    def current_products(self) -> DataFrame:
        return self.product.where("is_current")


def load_dimensions(spark: SparkSession, src: Sources, wh: Warehouse,
                    store_as_of: dt.datetime = cal.QUARTER_LOAD) -> Dimensions:
    """Build the four dimensions of the sales facts from the raw sources."""
    built = load_all(DimensionLoader(wh, spark), src.holiday_calendar, src.store_master, src.product_catalog,
                     src.supplier_prices, src.crm_customers, store_as_of)
    return Dimensions(date=built["date"], store=built["store"], product=built["product"], customer=built["customer"],
                      store_rows=wh.batches("dim_store")[-1]["row_count"])


def resolve_keys(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Add date, store, product (with unit cost) and customer keys; misses stay NULL."""
    out = lookup(sales.withColumn("__day", F.to_date("transaction_date")), dims.date, "__day", "date",
                 ["date_key"], broadcast=True).drop("__day")
    stores = bounded_broadcast(dims.store.select("store_id", "store_key"), known_rows=dims.store_rows)
    out = out.join(stores, "store_id", "left")
    out = lookup(out, dims.current_products, "product_id", "product_id", ["product_key", "unit_cost"])
    out = lookup(out, dims.current_customers, "customer_id", "customer_id", ["customer_key"],
                 null_spread=NULL_CUSTOMER_SPREAD, spread_by="transaction_id")
    return out.withColumn("customer_key", F.coalesce(F.col("customer_key"), F.lit(UNKNOWN_CUSTOMER).cast("bigint")))


def with_metrics(rows: DataFrame) -> DataFrame:
    rev = money.revenue(F.col("quantity"), F.col("unit_price"))
    return (rows.withColumn("revenue", rev)
            .withColumn("discount_amount", money.discount_amount(F.col("revenue"), F.col("discount"))))


def sellable() -> F.Column:
    """Whether quantity and price are known and positive."""
    return F.coalesce((F.col("quantity") > 0) & (F.col("unit_price") > 0), F.lit(False))


def merge_reason() -> F.Column:
    """First failing check of the merge, or NULL for a loadable row."""
    return (F.when(~sellable(), "non_positive")
            .when(F.col("store_key").isNull(), "unknown_store")
            .when(F.col("product_key").isNull(), "unknown_product")
            .when(F.col("date_key").isNull(), "unknown_date"))


def sorted_facts(facts: DataFrame) -> DataFrame:
    """Sort the facts of each partition by date and store, so month folders hold sorted files."""
    # Writing month folders needs rows in order of months, and would sort them again without.
    return facts.withColumn("month", month_label(F.col("transaction_date"))).sortWithinPartitions("month", "date_key", "store_key")


def merge_sales(wh: Warehouse, staged: DataFrame, dims: Dimensions, as_of: dt.datetime,
                fact_table: str = "fact_sales", reject_table: str = "sales_rejects",
                slice_col: str | None = None, slice_width: dt.timedelta | None = None,
                batch: str | None = None) -> dict:
    """Insert-only merge of one batch of staged sales into the fact table.

    With ``slice_col`` the batch holds several consecutive slices of arrival
    (e.g. daily windows) that load as if one after another, in one job: a
    transaction keeps its latest row per slice, loads in the first slice where
    that row is valid, is rejected in the slices before, and is skipped after.
    Validity depends only on the row, so this equals loading slice by slice;
    keys follow (slice, transaction id) order, as sequential loads would give.

    Returns the counts of input rows, facts, rejects and skipped duplicates
    (input = facts + rejects + skipped).
    """
    batch = batch or batch_id(as_of)
    slices = [slice_col] if slice_col else []
    loaded = LoadedIds(wh, fact_table, "transaction_id")
    loaded.catch_up(batch)
    rows = staged.select(*POS_SALES_COLUMNS, "recorded_at", *slices)
    resolved = resolve_keys(loaded.without_loaded(rows, batch), dims).withColumn("reject_reason", merge_reason())
    # Facts hold keys; only rejects show the ids as they came.
    resolved = resolved.withColumns({c: F.when(F.col("reject_reason").isNotNull(), F.col(c)) for c in ("store_id", "product_id", "customer_id")})
    if slice_col:
        first_ok = F.min(F.when(F.col("reject_reason").isNull(), F.col(slice_col))).over(
            Window.partitionBy("transaction_id"))
        latest = latest_per_key(resolved.repartition("transaction_id"), ["transaction_id", slice_col], "recorded_at")
        latest = (latest.withColumn("__first_ok", first_ok)
                  .where(F.col("__first_ok").isNull() | (F.col(slice_col) <= F.col("__first_ok")))
                  .drop("__first_ok"))
        labelled = deal_in_order(latest, [slice_col, "transaction_id"]).sortWithinPartitions(slice_col, "transaction_id")
        load_date = (F.col(slice_col) + F.expr(f"INTERVAL {int(slice_width.total_seconds())} SECONDS")
                     ).cast("timestamp_ntz")
    else:
        # The ranges that bring the rows of an id together also put the ids in the order of their keys.
        labelled = latest_per_key(deal_in_order(resolved, ["transaction_id"]), ["transaction_id"], "recorded_at")
        load_date = ts(as_of)
    labelled.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = labelled.where(F.col("reject_reason").isNotNull()).select(
            "transaction_id", "reject_reason", *[c for c in POS_SALES_COLUMNS if c != "transaction_id"],
            "recorded_at", *slices, F.lit(as_of.date()).alias("run_date"))
        n_rejects = wh.write(rejects, reject_table, batch, partition_by=["run_date"])
        good = labelled.where(F.col("reject_reason").isNull()).select(
            "date_key", "store_key", "product_key", "customer_key", "transaction_id", "quantity", "unit_price",
            "discount", "unit_cost", "transaction_date", "total_amount", *slices)
        start = wh.greatest_noted(fact_table, excluding=batch)
        facts = with_metrics(sorted_facts(number_rows(good, "sales_key", start_after=start, part_rows=PART_FACTS))).withColumn(
            "cost", money.line_cost(F.col("unit_cost"), F.col("quantity"))).select(
            "sales_key", "date_key", "store_key", "product_key", "customer_key", "transaction_id", "quantity",
            "unit_price", F.col("discount").alias("discount_percent"), "discount_amount", "revenue", "cost",
            money.to_money(F.col("revenue") - F.col("cost")).alias("gross_profit"),
            F.col("total_amount").alias("net_revenue"), "transaction_date", load_date.alias("load_date"), *slices, "month")
        n_facts = wh.write(facts, fact_table, batch, partition_by=["month"], max_of="sales_key")
    finally:
        labelled.unpersist()
    n_input = staged.count()
    counts = {"input": n_input, "facts": n_facts, "rejects": n_rejects, "skipped": n_input - n_facts - n_rejects}
    # Audit row of the load: every input row is a fact, a reject or a skipped duplicate.
    audit = wh.spark.range(1).select(F.lit(fact_table).alias("fact_table"), F.lit(batch).alias("batch_id"),
                                     *[F.lit(v).cast("bigint").alias(k) for k, v in counts.items()])
    wh.write(audit, "load_counts", f"{batch}-{fact_table}", count=False)
    return counts


def read_facts(wh: Warehouse, fact_table: str = "fact_sales", first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """The loaded facts; with ``first`` and ``last``, those of sales on these days, read from their months' files only."""
    facts = wh.read(fact_table)
    if first is not None:
        facts = facts.where(F.col("month").between(f"{first:%Y-%m}", f"{last:%Y-%m}")
                            & (F.col("transaction_date") >= ts(dt.datetime.combine(first, dt.time())))
                            & (F.col("transaction_date") < ts(dt.datetime.combine(last + dt.timedelta(days=1), dt.time()))))
    return facts.select(*FACT_COLUMNS)


def transform_sales(wh: Warehouse, sales: DataFrame, dims: Dimensions, as_of: dt.datetime,
                    window: dt.timedelta = dt.timedelta(hours=24), fact_table: str = "fact_sales_flow",
                    reject_table: str = "sales_flow_rejects") -> DataFrame:
    """Data-flow load of the sales of the trailing window (lower bound inclusive, no upper bound).

    Every input row is kept (no duplicate check) and labelled: unknown date,
    store or product, invalid (non-positive quantity or price), or loaded. Net
    revenue is computed from the line, not copied from the till total. Loaded
    rows are appended to the fact table; the others go to a reject file named by
    the run date. Returns the labelled rows as written.
    """
    batch = batch_id(as_of)
    recent = sales.where(F.col("transaction_date") >= ts(as_of - window))
    rows = with_metrics(resolve_keys(recent, dims))
    status = (F.when(F.col("date_key").isNull(), "unknown_date").when(F.col("store_key").isNull(), "unknown_store")
              .when(F.col("product_key").isNull(), "unknown_product")
              .when(~sellable(), "invalid").otherwise("loaded"))
    out = rows.select(
        "transaction_id", "recorded_at", status.alias("status"), "date_key", "store_key", "product_key",
        "customer_key", "quantity", "unit_price", "revenue", "discount_amount",
        money.net_of_discount(F.col("revenue"), F.col("discount_amount")).alias("net_revenue"),
        "transaction_date", "discount")
    wh.write(out, "sales_flow_rows", batch)
    written = wh.read_batch("sales_flow_rows", batch)
    rejects = written.where(F.col("status") != "loaded")
    wh.write(rejects.withColumn("run_date", F.lit(as_of.date())), reject_table, batch, partition_by=["run_date"])
    write_reject_file(rejects.withColumnRenamed("status", "reason"), f"{wh.root}/reject_files/sales", as_of.date())
    existing = wh.read(fact_table, before=batch)
    loaded = written.where(F.col("status") == "loaded")
    keyed = assign_keys(loaded, ["transaction_id", "recorded_at"], "sales_key", start_after=max_key(existing, "sales_key"), part_rows=PART_FACTS)
    facts = keyed.select("sales_key", "date_key", "store_key", "product_key", "customer_key", "transaction_id",
                         "quantity", "unit_price", F.col("discount").alias("discount_percent"), "discount_amount",
                         "revenue", "net_revenue", "transaction_date", ts(as_of).alias("load_date"))
    wh.write(sorted_facts(facts), fact_table, batch, partition_by=["month"])
    return written.drop("transaction_date", "discount")


def sales_run_dims(spark: SparkSession, tables_dir: str) -> Dimensions:
    """Dimensions of a quarter-end load built into a fresh warehouse (for inspection and tests)."""
    return load_dimensions(spark, Sources(spark, tables_dir), Warehouse(spark, new_run_dir(spark, "dims"), fresh=True))


class SalesRun:
    """One quarter-end load of dimensions and sales facts from the raw sources, into a fresh warehouse."""

    def __init__(self, spark: SparkSession, tables_dir: str, wh: Warehouse):
        self.spark = spark
        self.src = Sources(spark, tables_dir)
        self.wh = wh
        self._dims: Dimensions | None = None
        self._facts: DataFrame | None = None
        self.counts: dict | None = None

    @property
    def dims(self) -> Dimensions:
        if self._dims is None:
            self._dims = load_dimensions(self.spark, self.src, self.wh)
        return self._dims

    def facts(self, as_of: dt.datetime = cal.QUARTER_LOAD) -> DataFrame:
        """Merge every staged sale into an empty fact table and return the facts."""
        if self._facts is None:
            self.counts = merge_sales(self.wh, self.src.pos_sales, self.dims, as_of)
            self._facts = read_facts(self.wh)
        return self._facts

    def rejects(self) -> DataFrame:
        self.facts()
        return self.wh.read("sales_rejects")


def loaded_dimensions(wh: Warehouse) -> Dimensions:
    """The latest snapshots of the dimensions in a warehouse."""
    date, store, product, customer = (wh.read(f"dim_{x}", latest_only=True) for x in ("date", "store", "product", "customer"))
    return Dimensions(date, store, product, customer, store_rows=wh.batches("dim_store")[-1]["row_count"])


class LoadedSales:
    """The dimensions and sales facts that a warehouse holds; reports take it in place of a ``SalesRun``."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.dims = loaded_dimensions(wh)

    def facts(self) -> DataFrame:
        return read_facts(self.wh)

    def rejects(self) -> DataFrame:
        return self.wh.read("sales_rejects")
