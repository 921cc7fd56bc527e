"""The rules that staged tables must pass before they load, and what happens to rows that don't."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import cleansing
from shelfwise.operators.gate import DEFAULT, MARK, REJECT, STOP, Rule, load_through_gate
from shelfwise.operators.quality import fits_decimal, fits_int
from shelfwise.plans import calendar as cal
from shelfwise.plans.dimensions import build_date_dim
from shelfwise.plans.extracts import INVENTORY_COUNTS
from shelfwise.plans.sales import UNKNOWN_CUSTOMER, sellable
from shelfwise.session import new_run_dir
from shelfwise.sinks.warehouse import Warehouse, batch_id
from shelfwise.sources.tables import Sources


def sales_rules(src: Sources) -> list[Rule]:
    """A day outside the calendar stops the load; an unknown customer loads under the key of unknown ones."""
    return [
        Rule("known_date", STOP, key=F.to_date("transaction_date"), known=build_date_dim(src.spark, src.holiday_calendar).select("date")),
        Rule("known_store", REJECT, key=F.col("store_id"), known=src.store_master.select("store_id")),
        Rule("known_product", REJECT, key=F.col("product_id"), known=src.product_catalog.select("product_id")),
        Rule("known_customer", DEFAULT, key=F.col("customer_id"), known=src.crm_customers.select("customer_id"), optional=True,
             defaults={"customer_key": F.lit(UNKNOWN_CUSTOMER).cast("bigint")}),
        Rule("positive", REJECT, passes=sellable()),
        Rule("revenue_range", REJECT, passes=fits_decimal(F.col("quantity") * F.col("unit_price"), 18, 2)),
    ]


def gate_staged_tables(wh: Warehouse, src: Sources, as_of: dt.datetime) -> DataFrame:
    """Take four staged tables through their rules; returns how many rows failed each rule and how many loaded."""
    counts = reduce(lambda a, b: a & b, [F.coalesce(fits_int(F.col(c)), F.lit(True)) for c in INVENTORY_COUNTS])
    email = cleansing.email_valid(cleansing.email_clean(F.col("email")))
    tables = [
        ("pos_sales", src.pos_sales, sales_rules(src), "transaction_id"),
        ("inventory_snapshots", src.inventory_snapshots, [Rule("count_range", REJECT, passes=counts)], "product_id"),
        ("supplier_prices", src.supplier_prices, [Rule("known_cost", REJECT, passes=F.col("unit_cost").isNotNull())], "product_id"),
        ("crm_customers", src.crm_customers, [Rule("email_format", MARK, passes=email)], "customer_id"),
    ]
    return reduce(DataFrame.union, [load_through_gate(wh, name, rows, rules, batch_id(as_of), spread_by) for name, rows, rules, spread_by in tables])


def gate_staged_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the staged tables of a quarter-end load, each rule with its own policy."""
    wh = Warehouse(spark, new_run_dir(spark, "staging-gate"), fresh=True)
    return gate_staged_tables(wh, Sources(spark, tables_dir), cal.QUARTER_LOAD)
