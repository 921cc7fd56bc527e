"""Daily inventory facts from weekly stock snapshots, and the stock reports.

Days of supply need each store-product's unit sales over the 30 days ending on
a snapshot date. Stock rows and daily unit totals (pre-aggregated per store,
product and day) are put in one order of days per store and product, where a
window over a range of days sums the totals before each stock row. Only the
sales of the days that some window reaches are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.functions.dates import ts
from shelfwise.operators.dedup import latest_per_key
from shelfwise.operators.lookups import bounded_broadcast
from shelfwise.plans import calendar as cal
from shelfwise.plans.extracts import convert_inventory
from shelfwise.plans.sales import Dimensions, SalesRun, read_facts
from shelfwise.session import new_run_dir
from shelfwise.sinks.warehouse import Warehouse, batch_id
from shelfwise.sources.tables import INVENTORY_COLUMNS

SUPPLY_WINDOW_DAYS = 30
INVENTORY_FACT_COLUMNS = ["date_key", "store_key", "product_key", "store_id", "product_id", "snapshot_date",
                          "quantity_on_hand", "quantity_on_order", "reorder_point", "inventory_value",
                          "days_of_supply", "load_date"]

#: Days of supply beyond the int range, on either side, are reported as its end.
LEAST_DAYS, MOST_DAYS = -(2**31), 2**31 - 1


def sales_before(wh: Warehouse, stock: DataFrame, days: int) -> DataFrame:
    """The sales facts of the days that the ``days`` days up to any snapshot date of ``stock`` cover."""
    first, last = stock.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
    if first is None:
        return read_facts(wh).limit(0)
    return read_facts(wh, first=first - dt.timedelta(days=days - 1), last=last)


def with_trailing_sales(stock: DataFrame, facts: DataFrame, days: int, sums: dict[str, str]) -> DataFrame:
    """``stock`` with sums of fact columns (name: column) over the ``days`` days ending on each row's snapshot date.

    The sums are NULL without sales.
    """
    daily = (facts.groupBy("store_key", "product_key", F.unix_date(F.to_date("transaction_date")).alias("day"))
             .agg(*[F.sum(column).alias(name) for name, column in sums.items()]))
    rows = stock.select("store_key", "product_key", F.unix_date("snapshot_date").alias("day"), F.struct(*stock.columns).alias("stock"))
    before = Window.partitionBy("store_key", "product_key").orderBy("day").rangeBetween(1 - days, 0)
    merged = daily.unionByName(rows, allowMissingColumns=True).select("stock", *[F.sum(name).over(before).alias(name) for name in sums])
    return merged.where(F.col("stock").isNotNull()).select("stock.*", *sums)


def build_inventory_facts(snapshots: DataFrame, dims: Dimensions, wh: Warehouse, load_date: dt.datetime,
                          days: int = SUPPLY_WINDOW_DAYS) -> tuple[DataFrame, DataFrame]:
    """(inventory facts, rejects). The latest extract wins per snapshot date, store and product."""
    converted = convert_inventory(snapshots.select(*INVENTORY_COLUMNS))
    bad = converted.where(F.size("failed_columns") > 0).select(
        *INVENTORY_COLUMNS, F.concat(F.lit("unconvertible:"), F.array_join("failed_columns", ",")).alias("reason"))
    good = latest_per_key(converted.where(F.size("failed_columns") == 0).drop("failed_columns"),
                          ["snapshot_date", "store_id", "product_id"], "extract_date")
    keyed = (good.join(F.broadcast(dims.date.select(F.col("date").alias("snapshot_date"), "date_key")),
                       "snapshot_date", "left")
             .join(bounded_broadcast(dims.store.select("store_id", "store_key"), known_rows=dims.store_rows), "store_id", "left")
             .join(dims.current_products.select("product_id", "product_key", "unit_cost"), "product_id", "left"))
    miss = (F.when(F.col("date_key").isNull(), "unknown_date").when(F.col("store_key").isNull(), "unknown_store")
            .when(F.col("product_key").isNull(), "unknown_product"))
    keyed = keyed.withColumn("reason", miss)
    unmatched = keyed.where(F.col("reason").isNotNull()).select(*INVENTORY_COLUMNS, "reason")
    matched = keyed.where(F.col("reason").isNull())
    supplied = with_trailing_sales(matched, sales_before(wh, snapshots, days), days, {"units": "quantity"})
    available = F.floor(F.col("quantity_on_hand").cast("bigint") * days / F.col("units"))
    out = (supplied.select(
        "date_key", "store_key", "product_key", "store_id", "product_id", "snapshot_date", "quantity_on_hand",
        "quantity_on_order", "reorder_point",
        money.to_money(F.col("quantity_on_hand") * F.col("unit_cost")).alias("inventory_value"),
        F.when(F.coalesce(F.col("units"), F.lit(0)) == 0, F.lit(None).cast("int"))
        .otherwise(F.greatest(F.least(available, F.lit(MOST_DAYS)), F.lit(LEAST_DAYS)).cast("int")).alias("days_of_supply"),
        ts(load_date).alias("load_date")))
    return out, bad.unionByName(unmatched)


def load_inventory(run: SalesRun, load_date: dt.datetime = cal.QUARTER_LOAD) -> DataFrame:
    """Write inventory facts partitioned by snapshot date; a rerun replaces the dates it loads."""
    run.facts()
    facts, rejects = build_inventory_facts(run.src.inventory_snapshots, run.dims, run.wh, load_date)
    batch = batch_id(load_date)
    run.wh.write(rejects, "inventory_fact_rejects", batch)
    laid_out = (facts.repartitionByRange("snapshot_date", "store_key", "product_key")
                .sortWithinPartitions("snapshot_date", "store_key", "product_key"))
    run.wh.write(laid_out, "fact_inventory", batch, partition_by=["snapshot_date"])
    return current_inventory(run.wh)


def current_inventory(wh: Warehouse) -> DataFrame:
    """The inventory facts as loaded: per snapshot date, the rows of the latest batch that loaded that date."""
    return wh.read_replacing("fact_inventory", "snapshot_date").select(*INVENTORY_FACT_COLUMNS)


def _run(spark: SparkSession, tables_dir: str, name: str) -> SalesRun:
    return SalesRun(spark, tables_dir, Warehouse(spark, new_run_dir(spark, name), fresh=True))


def load_fact_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_inventory(_run(spark, tables_dir, "fact-inventory"))


def stock_totals(inv: DataFrame) -> DataFrame:
    """Stock totals per snapshot date and store; never summed across dates."""
    low = F.col("reorder_point").isNotNull() & (F.col("quantity_on_hand") <= F.col("reorder_point"))
    return (inv.groupBy("snapshot_date", "store_id")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("quantity_on_hand").cast("bigint").alias("on_hand"),
                 F.sum("quantity_on_order").cast("bigint").alias("on_order"),
                 money.money_sum(F.col("inventory_value")).alias("inventory_value"),
                 F.count_if(low).alias("low_stock_items")))


def inventory_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_totals(load_inventory(_run(spark, tables_dir, "inventory-summary")))


def turnover(inv: DataFrame, wh: Warehouse, products: DataFrame, days: int = 7) -> DataFrame:
    """Stock turns and weeks of cover per snapshot date, store and category, from the sales of the ``days`` days up to it."""
    sold = with_trailing_sales(inv, sales_before(wh, inv, days), days, {"units": "quantity", "sold_cost": "cost"})
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    sums = (sold.join(products.select("product_key", "category"), "product_key")
            .groupBy("snapshot_date", "store_id", "category")
            .agg(total("quantity_on_hand").alias("on_hand"), money.money_sum(F.col("inventory_value")).alias("stock_value"),
                 total("units").alias("units_sold"), money.money_sum(F.col("sold_cost")).alias("cost_of_sales")))
    ratio = lambda a, b: F.col(a).cast("double") / F.col(b).cast("double")
    return sums.select("*", F.when(F.col("stock_value") > 0, ratio("cost_of_sales", "stock_value")).alias("stock_turns"),
                       F.when(F.col("units_sold") != 0, ratio("on_hand", "units_sold")).alias("weeks_of_cover"))


def inventory_turnover_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast the stock of each store and category sells, week by week."""
    run = _run(spark, tables_dir, "inventory-turnover")
    return turnover(load_inventory(run), run.wh, run.dims.product)


def low_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store products at or below their reorder point on the latest snapshot."""
    inv = load_inventory(_run(spark, tables_dir, "low-stock"))
    latest = inv.agg(F.max("snapshot_date")).first()[0]
    return (inv.where((F.col("snapshot_date") == F.lit(latest)) & F.col("reorder_point").isNotNull()
                      & (F.col("quantity_on_hand") <= F.col("reorder_point")))
            .select("store_id", "product_id", "quantity_on_hand", "quantity_on_order", "reorder_point",
                    "days_of_supply", (F.col("reorder_point") - F.col("quantity_on_hand")).alias("shortfall")))
