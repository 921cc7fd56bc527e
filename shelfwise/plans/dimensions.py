"""Dimension loads: date, store, product (Type 1) and customer (Type 2).

Date and store dimensions have a fixed, small size (days of three years, a few
hundred stores) and are broadcast wherever they are looked up. Product and
customer dimensions grow with the business and are joined by shuffle.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import date_key, day, ts
from shelfwise.operators.dedup import first_per_key, latest_per_key
from shelfwise.operators.history import latest_expired_versions
from shelfwise.operators.quality import ConstraintViolation, require_unique
from shelfwise.operators.scd import any_differs, classify_changes, differs, scd1_apply, scd2_apply
from shelfwise.plans import calendar as cal
from shelfwise.plans.customers import incoming_customers
from shelfwise.sinks.warehouse import Warehouse, batch_id
from shelfwise.sources.tables import PRODUCT_COLUMNS, STORE_COLUMNS

CUSTOMER_ATTRIBUTES = ["full_name", "email", "phone", "address", "city", "state", "zip_code", "country",
                       "segment", "loyalty_tier", "loyalty_points"]
CUSTOMER_TRACKED = ["full_name", "email", "phone", "address", "city", "state", "loyalty_tier", "segment"]
CUSTOMER_FIXED = ["email", "phone"]
CUSTOMER_CHANGING = ["loyalty_tier", "segment", "address", "city", "state"]
CUSTOMER_DIM_COLUMNS = ["customer_key", "customer_id", *CUSTOMER_ATTRIBUTES, "start_date", "end_date",
                        "is_current", "record_created_date", "record_modified_date"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "sub_category", "brand", "unit_price", "unit_cost", "color",
                      "size", "weight", "is_active"]
PRODUCT_DIM_COLUMNS = ["product_key", "product_id", *PRODUCT_ATTRIBUTES, "start_date", "end_date", "is_current"]
STORE_DIM_COLUMNS = ["store_key", *STORE_COLUMNS]
SUPPLIER_FILE_PATTERN = r"^pricing_.*\.csv$"


# -- date ---------------------------------------------------------------------------
def build_date_dim(spark: SparkSession, holidays: DataFrame, start: dt.date = cal.DATE_DIM_START,
                   end: dt.date = cal.DATE_DIM_END, fiscal_start_month: int = 1) -> DataFrame:
    """One row per calendar day with calendar, holiday, weekend and fiscal attributes.

    Holiday names are trimmed; several names on one date are sorted and joined
    with '; '. A fiscal year starts in ``fiscal_start_month`` and is named for
    the year it ends in.
    """
    n_days = (end - start).days + 1
    days = spark.range(n_days).select(F.date_add(day(start), F.col("id").cast("int")).alias("date"))
    names = (holidays.select(F.col("holiday_date").alias("date"), F.trim("holiday_name").alias("name"))
             .where((F.col("date") >= day(start)) & (F.col("date") <= day(end)))
             .groupBy("date").agg(F.array_join(F.array_sort(F.collect_set("name")), "; ").alias("holiday_name")))
    fiscal_index = F.pmod(F.month("date") - fiscal_start_month, F.lit(12)) + 1
    fiscal_year = (F.year("date") if fiscal_start_month == 1
                   else F.when(F.month("date") >= fiscal_start_month, F.year("date") + 1).otherwise(F.year("date")))
    return (days.join(F.broadcast(names), "date", "left").select(
        date_key(F.col("date")).alias("date_key"), "date",
        F.date_format("date", "EEEE").alias("day_of_week"),
        F.dayofmonth("date").alias("day_of_month"), F.dayofyear("date").alias("day_of_year"),
        F.weekofyear("date").alias("week_of_year"), F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"), F.quarter("date").alias("quarter"),
        F.year("date").alias("year"), F.col("holiday_name").isNotNull().alias("is_holiday"), "holiday_name",
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
        F.concat(F.lit("P"), F.lpad(fiscal_index.cast("string"), 2, "0")).alias("fiscal_period"),
        F.concat(F.lit("Q"), (F.floor((fiscal_index - 1) / 3) + 1).cast("string")).alias("fiscal_quarter"),
        fiscal_year.cast("int").alias("fiscal_year"),
    ))


# -- store --------------------------------------------------------------------------
def latest_stores(stores: DataFrame) -> DataFrame:
    """The latest source row per store id (rows equal in id and update time are copies)."""
    return latest_per_key(stores, ["store_id"], "updated_at").select(*STORE_COLUMNS)


def load_store_dim(current: DataFrame | None, stores: DataFrame, start_after: int | None = None) -> DataFrame:
    """Type 1 store dimension: unique on store id, keys stable across loads."""
    incoming = latest_stores(stores)
    require_unique(incoming, ["store_id"], "store dimension input")
    dim = scd1_apply(current, incoming, key="store_id", surrogate_key="store_key", attributes=STORE_COLUMNS[1:],
                     start_after=start_after)
    return dim.select(*STORE_DIM_COLUMNS)


# -- supplier cost and product ------------------------------------------------------
def supplier_candidates(prices: DataFrame) -> DataFrame:
    """Quotes from files matching the pricing file pattern, with a cost."""
    return prices.where(F.col("file_name").rlike(SUPPLIER_FILE_PATTERN) & F.col("unit_cost").isNotNull())


def effective_supplier_cost(prices: DataFrame, as_of: dt.date = cal.COST_AS_OF) -> DataFrame:
    """Per product, the quote in force on ``as_of``: latest effective date, then lowest cost, then supplier."""
    candidates = supplier_candidates(prices).where(F.col("effective_date") <= day(as_of))
    best = first_per_key(candidates, ["product_id"], [F.col("effective_date").desc(), F.col("unit_cost").asc(),
                                                      F.col("supplier_id").asc()])
    return best.select("product_id", "supplier_id", "unit_cost", "effective_date")


def supplier_price_rises(prices: DataFrame, start: dt.date, end: dt.date, percent: int) -> DataFrame:
    """Products whose supplier cost in force rose by more than ``percent`` from ``start`` to ``end``, judged without rounding."""
    old, new = (effective_supplier_cost(prices, at).select("product_id", F.col("supplier_id").alias(f"{name}_supplier_id"),
                                                           F.col("unit_cost").alias(f"{name}_cost"))
                for name, at in (("old", start), ("new", end)))
    rise = F.col("new_cost") - F.col("old_cost")
    size = F.abs("old_cost")
    return (old.join(new, "product_id").where((rise > 0) & (rise * 100 > size * percent))
            .select("product_id", "old_supplier_id", "new_supplier_id", "old_cost", "new_cost", rise.cast("decimal(18,2)").alias("rise"),
                    F.when(size > 0, (rise * 100).cast("double") / size.cast("double")).alias("rise_pct")))


def product_load_rows(catalog: DataFrame, costs: DataFrame, since: dt.datetime | None,
                      until: dt.datetime | None) -> DataFrame:
    """The catalogue rows of one load window, latest per product, with the effective cost."""
    rows = catalog
    if since is not None:
        rows = rows.where(F.col("updated_at") >= ts(since))
    if until is not None:
        rows = rows.where(F.col("updated_at") < ts(until))
    latest = latest_per_key(rows, ["product_id"], "updated_at").select(*PRODUCT_COLUMNS)
    return latest.join(costs.select("product_id", "unit_cost"), "product_id", "left")


def load_product_dim(current: DataFrame | None, incoming: DataFrame, as_of: dt.datetime,
                     start_after: int | None = None) -> DataFrame:
    """Type 1 product dimension: overwrite attributes, insert new products, keep keys and start dates."""
    dim = scd1_apply(current, incoming, key="product_id", surrogate_key="product_key",
                     attributes=PRODUCT_ATTRIBUTES, as_of=ts(as_of), validity=True, start_after=start_after)
    return dim.select(*PRODUCT_DIM_COLUMNS)


# -- customer -----------------------------------------------------------------------
def customer_scd2_night(current: DataFrame | None, incoming: DataFrame, as_of: dt.datetime,
                        start_after: int | None = None) -> DataFrame:
    """Type 2: a change to any tracked attribute (null-safe) expires the current row and inserts a version."""
    return scd2_apply(current, incoming, key="customer_id", surrogate_key="customer_key",
                      attributes=CUSTOMER_ATTRIBUTES, as_of=ts(as_of), start_after=start_after,
                      new_version=lambda c, i: any_differs(CUSTOMER_TRACKED, c, i)).select(*CUSTOMER_DIM_COLUMNS)


def classify_customers(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Label incoming customers new, fixed, changing or unchanged against the current dimension rows."""
    if current is None:
        return incoming.withColumn("change_class", F.lit("new"))
    return classify_changes(current.where("is_current"), incoming, "customer_id", CUSTOMER_FIXED, CUSTOMER_CHANGING)


def customer_classified_night(current: DataFrame | None, incoming: DataFrame, as_of: dt.datetime,
                              start_after: int | None = None) -> DataFrame:
    """Data-flow variant: only 'changing' rows expire and insert; 'new' rows insert; others change nothing."""
    labelled = classify_customers(current, incoming)
    # Keys labelled fixed or unchanged are left out of the batch, so their rows stay as they are.
    batch = labelled.where(F.col("change_class").isin("new", "changing")).drop("change_class")
    return scd2_apply(current, batch, key="customer_id", surrogate_key="customer_key",
                      attributes=CUSTOMER_ATTRIBUTES, as_of=ts(as_of), start_after=start_after,
                      new_version=lambda c, i: F.lit(True)).select(*CUSTOMER_DIM_COLUMNS)


class DimensionLoader:
    """Loads the dimensions of the warehouse into snapshots, one per batch."""

    def __init__(self, wh: Warehouse, spark: SparkSession):
        self.wh = wh
        self.spark = spark

    def date_dim(self, holidays: DataFrame) -> DataFrame:
        dim = build_date_dim(self.spark, holidays)
        self.wh.write(dim, "dim_date", "static")
        return self.wh.read("dim_date", latest_only=True)

    def store_dim(self, stores: DataFrame, as_of: dt.datetime) -> DataFrame:
        current = self.wh.read("dim_store", latest_only=True)
        start = self.wh.noted_max("dim_store")
        self.wh.write(load_store_dim(current, stores, start), "dim_store", batch_id(as_of), max_of="store_key")
        return self.wh.read("dim_store", latest_only=True)

    def product_dim(self, catalog: DataFrame, prices: DataFrame, loads=cal.PRODUCT_LOADS,
                    cost_as_of: dt.date = cal.COST_AS_OF) -> DataFrame:
        """Each load takes the catalogue rows updated since the previous load; the last takes the rest."""
        costs = effective_supplier_cost(prices, cost_as_of)
        previous = None
        for i, as_of in enumerate(loads):
            current = self.wh.read("dim_product", latest_only=True, before=batch_id(as_of))
            until = as_of if i < len(loads) - 1 else None
            incoming = product_load_rows(catalog, costs, previous, until)
            dim = load_product_dim(current, incoming, as_of, self.wh.noted_max("dim_product", before=batch_id(as_of)))
            require_unique(dim.where("is_current"), ["product_id"], "product dimension")
            self.wh.write(dim, "dim_product", batch_id(as_of), max_of="product_key")
            previous = as_of
        return self.wh.read("dim_product", latest_only=True)

    def customer_dim(self, crm: DataFrame, nights=cal.CRM_NIGHTS, classified: bool = False,
                     table: str | None = None) -> DataFrame:
        """Apply each nightly extract in order; a rerun of a night starts from the snapshot before it."""
        table = table or ("dim_customer_classified" if classified else "dim_customer")
        step = customer_classified_night if classified else customer_scd2_night
        for night in nights:
            self.customer_night(incoming_customers(crm, night), night, step, table)
        return self.wh.read(table, latest_only=True)

    def customer_night(self, incoming: DataFrame, night: dt.datetime, step=customer_scd2_night, table: str = "dim_customer") -> None:
        """Apply one night's customers, one row per customer id, to the snapshot before that night."""
        current = self.wh.read(table, latest_only=True, before=batch_id(night))
        dim = step(current, incoming, night, self.wh.noted_max(table, before=batch_id(night))).persist()
        try:
            wrong = current_customer_check(dim).limit(1).collect()
            if wrong:
                raise ConstraintViolation(f"{table}: not one current row per customer, e.g. {wrong[0].asDict()}")
            self.wh.write(dim, table, batch_id(night), max_of="customer_key")
        finally:
            dim.unpersist()


def load_all(loader: "DimensionLoader", holidays: DataFrame, stores: DataFrame, catalog: DataFrame,
             prices: DataFrame, crm: DataFrame, as_of: dt.datetime) -> dict[str, DataFrame]:
    """Load the four dimensions concurrently; they read different sources and write different tables.

    Spark runs jobs submitted from several driver threads side by side, so the
    small jobs of one load fill cores the others leave idle.
    """
    loads = {
        "date": lambda: loader.date_dim(holidays),
        "store": lambda: loader.store_dim(stores, as_of),
        "product": lambda: loader.product_dim(catalog, prices),
        "customer": lambda: loader.customer_dim(crm),
    }
    with ThreadPoolExecutor(max_workers=len(loads)) as pool:
        futures = {name: pool.submit(load) for name, load in loads.items()}
        return {name: f.result() for name, f in futures.items()}


def current_customer_check(dim: DataFrame) -> DataFrame:
    """Customer ids with other than one current row (empty for a sound dimension)."""
    return (dim.groupBy("customer_id").agg(F.count_if("is_current").alias("current_rows"))
            .where(F.col("current_rows") != 1))


def version_as_of(dim: DataFrame, at: dt.datetime) -> DataFrame:
    """The version of each customer valid at ``at`` (ranges are [start, end))."""
    t = ts(at)
    return (dim.where((F.col("start_date") <= t) & (F.col("end_date").isNull() | (t < F.col("end_date"))))
            .select("customer_id", "customer_key", "loyalty_tier", "segment", "city", "state"))


def tier_transitions(dim: DataFrame) -> DataFrame:
    """Counts of customers moving between loyalty tiers across consecutive versions."""
    w = Window.partitionBy("customer_id").orderBy("start_date", "customer_key")
    pairs = dim.select("customer_id", F.lag("loyalty_tier").over(w).alias("from_tier"),
                       F.col("loyalty_tier").alias("to_tier"), F.lag("customer_key").over(w).alias("prev_key"))
    return (pairs.where(F.col("prev_key").isNotNull() & ~F.col("from_tier").eqNullSafe(F.col("to_tier")))
            .groupBy("from_tier", "to_tier").agg(F.count(F.lit(1)).alias("transitions")))


def latest_changes(dim: DataFrame) -> DataFrame:
    """What each customer's latest new version changed: one row per tracked attribute, with both values.

    The latest expired version is compared with the current one. Customers with a
    single version have no row.
    """
    before = latest_expired_versions(dim, "customer_id").alias("before")
    pairs = before.join(dim.where("is_current").alias("now"), F.col("before.customer_id") == F.col("now.customer_id"))
    changes = F.array(*[
        F.when(differs(F.col(f"before.{c}"), F.col(f"now.{c}")),
               F.struct(F.lit(c).alias("attribute"), F.col(f"before.{c}").alias("old_value"), F.col(f"now.{c}").alias("new_value")))
        for c in CUSTOMER_TRACKED])
    return pairs.select("now.customer_id", F.col("before.end_date").alias("changed_at"),
                        F.inline(F.array_compact(changes)))
