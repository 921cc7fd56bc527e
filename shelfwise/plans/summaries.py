"""Stored sales summaries, kept up to date from the loaded warehouse.

After a fact load only the days on which it inserted a fact are summarised anew,
with all their facts, and replace the stored rows of those days. Months follow the
same rule. The year report adds up the stored days instead of reading facts again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import month_label, ts
from shelfwise.operators.lookups import bounded_broadcast
from shelfwise.plans import calendar as cal
from shelfwise.plans.sales import Dimensions, merge_sales, read_facts
from shelfwise.plans.sales_reports import day_store_summary, month_category_summary, sales_run, year_region_rollup
from shelfwise.sinks.warehouse import Warehouse, batch_id

DAY_STORE_COLUMNS = ["sale_date", "store_id", "transactions", "units", "revenue", "net_revenue", "gross_profit", "customers",
                     "refreshed_at"]


def facts_of_periods(facts: DataFrame, days: DataFrame, unit: str) -> DataFrame:
    """All facts of the periods (days or months) that ``days`` fall in.

    The date dimension bounds how many there are, so they are broadcast; their
    first and last day limit which files are read.
    """
    periods = days.select(F.date_trunc(unit, "sale_date").cast("date").alias("period")).distinct()
    first, last = periods.agg(F.min("period"), F.max("period")).first()
    if first is None:
        return facts.where(F.lit(False))
    end = last + dt.timedelta(days=1 if unit == "day" else 31)
    sold = F.col("transaction_date")
    near = facts.where((sold >= ts(first.isoformat())) & (sold < ts(end.isoformat())))
    return near.join(F.broadcast(periods), F.date_trunc(unit, F.to_date(sold)).cast("date") == F.col("period"), "left_semi")


def refresh_sales_summaries(wh: Warehouse, dims: Dimensions, as_of: dt.datetime) -> int:
    """Rewrite the summaries that the load of ``as_of`` touched; returns the rows written per day and store."""
    batch = batch_id(as_of)
    inserted, facts = wh.read_batch("fact_sales", batch), read_facts(wh)
    days = inserted.select(F.to_date("transaction_date").alias("sale_date")).distinct()
    stores = bounded_broadcast(dims.store.select("store_key", "store_id", "region"), known_rows=dims.store_rows)
    daily = day_store_summary(facts_of_periods(facts, days, "day"), stores).withColumn("refreshed_at", ts(as_of))
    rows = wh.write(daily.repartition("sale_date"), "sales_summary_day_store", batch, partition_by=["sale_date"])
    monthly = month_category_summary(facts_of_periods(facts, days, "month"), dims.product)
    wh.write(monthly, "sales_summary_month_category", batch)
    stored = wh.read_replacing("sales_summary_day_store", "sale_date").withColumn("year", F.year("sale_date"))
    wh.write(year_region_rollup(stored.join(stores, "store_id")), "sales_summary_year_region", batch)
    return rows


def refresh_summary_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored daily summary after two fact loads, each of which rewrote only the days it touched."""
    run = sales_run(spark, tables_dir, "refresh-summaries")
    landed = run.src.pos_sales.where(F.col("recorded_at") <= ts(cal.MID_QUARTER_CUTOFF))
    for sales, as_of in ((landed, cal.MID_QUARTER_LOAD), (run.src.pos_sales, cal.QUARTER_LOAD)):
        merge_sales(run.wh, sales, run.dims, as_of)
        refresh_sales_summaries(run.wh, run.dims, as_of)
    return run.wh.read_replacing("sales_summary_day_store", "sale_date").select(*DAY_STORE_COLUMNS)
