"""What each customer is worth over store and web purchases, with scores from 1 to 5.

A score says how many fifths of all customers have a strictly smaller value. The
four values that part the fifths come from a distributed sort, so no task ranks
all customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.functions.dates import literal
from shelfwise.operators.keys import assign_keys, release_held
from shelfwise.plans import calendar as cal
from shelfwise.plans.orders import validated
from shelfwise.plans.sales import UNKNOWN_CUSTOMER
from shelfwise.plans.sales_reports import sales_run
from shelfwise.sinks.warehouse import batch_id

SCORES = 5
#: Web orders in these states are no purchases.
UNDONE_ORDERS = ["Cancelled", "Returned"]


def purchases_by_customer(facts: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Counts, amounts and the last purchase per customer over both channels."""
    store = (facts.where(F.col("customer_key") != UNKNOWN_CUSTOMER).groupBy("customer_key")
             .agg(F.count(F.lit(1)).alias("store_purchases"), F.sum("net_revenue").alias("store_net"),
                  F.max("transaction_date").alias("last_purchase"))
             .join(customers.select("customer_key", "customer_id"), "customer_key").drop("customer_key"))
    web = (orders.where(~F.col("order_status").isin(UNDONE_ORDERS)).groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("web_purchases"), F.sum("total_amount").alias("web_net"),
                F.max("order_date").alias("last_purchase")))
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
    return (store.unionByName(web, allowMissingColumns=True).groupBy("customer_id")
            .agg(count("store_purchases"), count("web_purchases"), money.money_sum(F.col("store_net")).alias("store_net"),
                 money.money_sum(F.col("web_net")).alias("web_net"), F.max("last_purchase").alias("last_purchase")))


def score(customers: DataFrame, value: Column, n: int) -> Column:
    """1 + floor(5 * c / n) for each of the ``n`` customers, c being how many have a smaller ``value``."""
    positions = [-(-k * n // SCORES) for k in range(1, SCORES)]
    values = customers.select(value.alias("value"), "customer_id")
    ranked = assign_keys(values, ["value", "customer_id"], "position")
    found = {r["position"]: r["value"] for r in ranked.where(F.col("position").isin(positions)).collect()}
    release_held()
    kind = values.schema["value"].dataType.simpleString()
    # At least m customers have a smaller value exactly when the m-th smallest value is smaller.
    return sum(((value > literal(found[p], kind)).cast("int") for p in positions), F.lit(1))


def customer_value_all_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's store and web purchases, scored by recency, frequency and spend."""
    run = sales_run(spark, tables_dir, "customer-value")
    orders, marks = validated(spark, tables_dir)
    valid = orders.join(marks.where("is_valid").select("payload_id", "position"), ["payload_id", "position"])
    n = run.wh.write(purchases_by_customer(run.facts(), run.dims.customer, valid), "customer_purchases", batch_id(cal.QUARTER_LOAD))
    customers = run.wh.read("customer_purchases")
    measures = {
        "recency_score": F.col("last_purchase"), "frequency_score": F.col("store_purchases") + F.col("web_purchases"),
        "monetary_score": F.col("store_net") + F.col("web_net"),
    }
    return customers.select("*", *[(score(customers, v, n) if n else F.lit(1)).alias(name) for name, v in measures.items()])
