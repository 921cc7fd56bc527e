"""Restate loaded sales whose source row was corrected after they loaded.

The fact load only inserts, so a later correction never reaches a loaded fact. This job
compares each fact with the latest row of its transaction, keeps what changes in an
adjustment table, and then writes the changed batches of facts anew. A batch without
changes is not touched. The adjustments are stored first and hold absolute values, so a
run that stops halfway can be repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.operators.dedup import latest_per_key
from shelfwise.plans.sales import sellable
from shelfwise.sinks.warehouse import Warehouse, batch_id

#: What is compared: the column of a fact, and that of the source row it follows.
RESTATED = {"quantity": "quantity", "unit_price": "unit_price", "net_revenue": "total_amount"}


def corrections(facts: DataFrame, sales: DataFrame) -> DataFrame:
    """Facts with other values than the latest row of their transaction, each with old and new ones.

    A sale whose latest row is no sale any more (a quantity or price of 0 or less) is voided: its new values are 0.
    """
    latest = (latest_per_key(sales.select("transaction_id", *RESTATED.values(), "recorded_at"), ["transaction_id"], "recorded_at")
              .select("transaction_id", sellable().alias("sold"), *[F.when(sellable(), F.col(c)).otherwise(F.lit(0)).cast(facts.schema[name].dataType).alias(f"new_{name}")
                                                                    for name, c in RESTATED.items()]))
    old = facts.select("transaction_id", *[c for c in facts.columns if c in ("fact_batch", "window_start")], *[F.col(c).alias(f"old_{c}") for c in RESTATED])
    differs = F.lit(False)
    for c in RESTATED:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return (old.join(latest, "transaction_id").where(differs)
            .withColumn("status", F.when(F.col("sold"), "corrected").otherwise("voided"))
            .withColumn("net_revenue_change", money.to_money(F.col("new_net_revenue") - F.col("old_net_revenue"))).drop("sold"))


def _restated(facts: DataFrame, changes: DataFrame) -> DataFrame:
    """``facts`` with their new values, and with all amounts that follow from them."""
    new = changes.select("transaction_id", *[f"new_{c}" for c in RESTATED])
    joined = facts.join(new, "transaction_id", "left")
    changed, quantity = F.col("new_quantity").isNotNull(), F.col("new_quantity")
    revenue = money.revenue(quantity, F.col("new_unit_price"))
    # A voided fact has no quantity to take a unit cost from, and stays without cost.
    cost = money.line_cost(money.to_money(F.coalesce(F.try_divide("cost", "quantity"), F.lit(0))), quantity)
    values = {"revenue": revenue, "discount_amount": money.discount_amount(revenue, F.col("discount_percent")), "cost": F.when(F.col("cost").isNotNull(), cost),
              "gross_profit": money.to_money(revenue - F.when(F.col("cost").isNotNull(), cost))} | {c: F.col(f"new_{c}") for c in RESTATED}
    return joined.select(*[F.when(changed, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in facts.columns])


def restate_sales(wh: Warehouse, sales: DataFrame, as_of: dt.datetime, fact_table: str = "fact_sales") -> DataFrame:
    """Bring the loaded facts in line with the latest rows of ``sales``; returns the changes of this run."""
    run, adjustments = batch_id(as_of), f"{fact_table}_adjustments"
    if wh.read_batch(adjustments, run) is None:
        facts = wh.read(fact_table).withColumn("fact_batch", F.regexp_extract("_metadata.file_path", "/batch=([^/]+)/", 1))
        wh.write(corrections(facts, sales), adjustments, run)
    changes = wh.read_batch(adjustments, run)
    for (batch,) in changes.select("fact_batch").distinct().collect():
        own = changes.where(F.col("fact_batch") == batch)
        wh.write(_restated(wh.read_batch(fact_table, batch), own), fact_table, batch, partition_by=["month"], max_of="sales_key")
    return changes.drop("fact_batch")
