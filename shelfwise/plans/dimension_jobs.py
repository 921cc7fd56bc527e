"""Dimension jobs and the reports read straight off the dimensions.

Each function takes a folder of raw source tables, runs its load into a fresh
warehouse on shared storage, and returns the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.operators.dedup import first_per_key
from shelfwise.operators.history import validate_scd2
from shelfwise.plans import calendar as cal
from shelfwise.plans.customers import changed_since, deduplicate, extract_of, incoming_customers
from shelfwise.plans.dimensions import (DimensionLoader, classify_customers, effective_supplier_cost,
                                        latest_changes, supplier_candidates, supplier_price_rises, tier_transitions, version_as_of)
from shelfwise.session import new_run_dir
from shelfwise.sinks.warehouse import Warehouse
from shelfwise.sources.tables import Sources


def _loader(spark: SparkSession, name: str) -> DimensionLoader:
    return DimensionLoader(Warehouse(spark, new_run_dir(spark, name), fresh=True), spark)


def build_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension of 2023-2025, written as a table."""
    return _loader(spark, "dim-date").date_dim(Sources(spark, tables_dir).holiday_calendar)


def load_store_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store dimension, unique on store id, with stable keys."""
    return _loader(spark, "dim-store").store_dim(Sources(spark, tables_dir).store_master, cal.QUARTER_LOAD)


def scd1_product_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Type 1 product dimension after its two loads."""
    src = Sources(spark, tables_dir)
    return _loader(spark, "dim-product").product_dim(src.product_catalog, src.supplier_prices)


def effective_supplier_cost_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier cost in force per product on the cost date."""
    return effective_supplier_cost(Sources(spark, tables_dir).supplier_prices, cal.COST_AS_OF)


def supplier_price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose supplier cost rose sharply over the quarter."""
    return supplier_price_rises(Sources(spark, tables_dir).supplier_prices, cal.ALERT_FROM, cal.ALERT_TO, cal.ALERT_PERCENT)


def product_margin_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List price against current supplier cost per product, with margin and a below-cost flag."""
    dim = scd1_product_dimension(spark, tables_dir)
    margin = money.to_money(F.col("unit_price") - F.col("unit_cost"))
    return dim.select(
        "product_id", "category", "unit_price", "unit_cost", margin.alias("margin"),
        F.when(F.col("unit_price") == 0, F.lit(None).cast("double"))
        .otherwise(F.lit(100.0) * margin.cast("double") / F.col("unit_price").cast("double")).alias("margin_pct"),
        (F.col("unit_cost") > F.col("unit_price")).alias("below_cost"))


def supplier_cost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quote of a supplier and product against that supplier's previous quote."""
    quotes = supplier_candidates(Sources(spark, tables_dir).supplier_prices)
    kept = first_per_key(quotes, ["supplier_id", "product_id", "effective_date"],
                         [F.col("extract_date").desc(), F.col("unit_cost").asc()])
    w = Window.partitionBy("supplier_id", "product_id").orderBy("effective_date")
    prev = kept.select("supplier_id", "product_id", "effective_date", "unit_cost",
                       F.lag("effective_date").over(w).alias("prev_effective_date"),
                       F.lag("unit_cost").over(w).alias("prev_unit_cost"))
    change = F.when(F.col("prev_unit_cost") == 0, F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * (F.col("unit_cost") - F.col("prev_unit_cost")).cast("double")
        / F.col("prev_unit_cost").cast("double"))
    return prev.where(F.col("prev_effective_date").isNotNull()).select(
        "supplier_id", "product_id", "effective_date", "prev_effective_date", "prev_unit_cost", "unit_cost",
        change.alias("change_pct"))


def _customer_dim(spark: SparkSession, tables_dir: str, classified: bool = False) -> DataFrame:
    name = "dim-customer-classified" if classified else "dim-customer"
    return _loader(spark, name).customer_dim(Sources(spark, tables_dir).crm_customers, classified=classified)


def customer_scd2_three_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the Type 2 customer dimension after the three nightly extracts."""
    return _customer_dim(spark, tables_dir)


def customer_scd_classified_three_nights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of the data-flow (classified) customer dimension after the three nights."""
    return _customer_dim(spark, tables_dir, classified=True)


def classify_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of the last night's customers against the classified dimension of the two nights before."""
    crm = Sources(spark, tables_dir).crm_customers
    loader = _loader(spark, "classify-customers")
    current = loader.customer_dim(crm, nights=cal.CRM_NIGHTS[:-1], classified=True)
    labelled = classify_customers(current, incoming_customers(crm, cal.LAST_CRM_NIGHT))
    return labelled.select("customer_id", "change_class")


def validate_customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broken histories in the Type 2 customer dimension (empty for a sound one)."""
    return validate_scd2(_customer_dim(spark, tables_dir), "customer_id", "customer_key")


def customer_version_as_of(spark: SparkSession, tables_dir: str, at=None) -> DataFrame:
    """The customer versions valid at noon between the second and third night."""
    return version_as_of(_customer_dim(spark, tables_dir), at or dt.datetime(2024, 3, 30, 12))


def loyalty_tier_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers moving between loyalty tiers across dimension versions."""
    return tier_transitions(_customer_dim(spark, tables_dir))


def latest_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attributes that each customer's latest new version changed, with the old and the new value."""
    return latest_changes(_customer_dim(spark, tables_dir))


def customer_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One net change per customer from change tracking, with current values; deletes are kept."""
    src = Sources(spark, tables_dir)
    changes = src.crm_change_log.dropDuplicates()
    op_rank = F.when(F.col("operation") == "I", 0).when(F.col("operation") == "U", 1).otherwise(2)
    order = F.struct("change_version", "changed_at", op_rank.alias("r"))
    net = (changes.groupBy("customer_id")
           .agg(F.min_by("operation", order).alias("first_op"), F.max_by("operation", order).alias("last_op"),
                F.min("change_version").alias("first_version"), F.max("change_version").alias("last_version"),
                F.count(F.lit(1)).alias("change_count")))
    net_op = F.when(F.col("last_op") == "D", "D").when(F.col("first_op") == "I", "I").otherwise("U")
    current = deduplicate(extract_of(src.crm_customers, cal.LAST_CRM_NIGHT)).select(
        "customer_id", "email", "loyalty_tier", "segment")
    joined = net.withColumn("net_operation", net_op).join(current, "customer_id", "left")
    deleted = F.col("net_operation") == "D"
    return joined.select(
        "customer_id", "net_operation", "first_version", "last_version", "change_count",
        *[F.when(deleted, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
          for c in ["email", "loyalty_tier", "segment"]])


def changed_customers_since_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of the last night's extract modified since the start of March, oldest change first."""
    return changed_since(Sources(spark, tables_dir).crm_customers, cal.LAST_CRM_NIGHT, dt.datetime(2024, 3, 1))


def latest_extract_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deduplicate(extract_of(Sources(spark, tables_dir).crm_customers, cal.LAST_CRM_NIGHT))

