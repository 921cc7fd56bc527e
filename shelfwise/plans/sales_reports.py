"""Reports over the sales facts: summaries, rankings, profiles and approximate statistics.

Each report reads the loaded warehouse that the session setting
``spark.shelfwise.reports.warehouse`` names. Without it, the report loads dimensions and
facts from the given folder of raw tables into a fresh warehouse on shared storage first. All
aggregations are partial (map-side) first, so a store holding a large share of
sales does not become one hot task; store and date dimensions are broadcast
because their size is fixed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.functions.dates import day, month_label, ts
from shelfwise.operators.dedup import top_k_per_group
from shelfwise.operators.lookups import bounded_broadcast
from shelfwise.plans import calendar as cal
from shelfwise.plans.sales import LoadedSales, SalesRun, merge_sales, read_facts, transform_sales
from shelfwise.session import LOADED_CONF, new_run_dir
from shelfwise.sinks.warehouse import Warehouse, batch_id
from shelfwise.sources.tables import Sources

# Sketch size for approximate distinct counts: 2^14 buckets (~0.8% relative error),
# and exact coupon counting while a group is small.
HLL_LG_K = 14
# Rank accuracy of approximate quantiles: error at most n / 10000 ranks.
QUANTILE_ACCURACY = 10000


def sales_run(spark: SparkSession, tables_dir: str, name: str) -> SalesRun:
    return SalesRun(spark, tables_dir, Warehouse(spark, new_run_dir(spark, name), fresh=True))


def loaded_sales(spark: SparkSession, tables_dir: str, name: str) -> SalesRun | LoadedSales:
    """What a report reads: the loaded warehouse that the session names, else one loaded from the landed tables."""
    loaded = spark.conf.get(LOADED_CONF, None)
    return LoadedSales(Warehouse(spark, loaded)) if loaded else sales_run(spark, tables_dir, name)


def _stores(run: SalesRun | LoadedSales) -> DataFrame:
    return bounded_broadcast(run.dims.store.select("store_key", "store_id", "region"), known_rows=run.dims.store_rows)


def monthly_region_report(facts: DataFrame, stores: DataFrame) -> DataFrame:
    """Net revenue, gross profit and transactions by month and store region."""
    return (facts.join(stores, "store_key")
            .groupBy(month_label(F.col("transaction_date")).alias("month"), "region")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 money.to_money(F.sum("net_revenue")).alias("net_revenue"),
                 money.to_money(F.sum("gross_profit")).alias("gross_profit")))


def monthly_region_net_revenue_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: loads dimensions and facts from the raw tables, then reports by month and region."""
    run = loaded_sales(spark, tables_dir, "monthly-region")
    return monthly_region_report(run.facts(), _stores(run))


def day_store_summary(facts: DataFrame, stores: DataFrame) -> DataFrame:
    return (facts.join(stores, "store_key")
            .groupBy(F.to_date("transaction_date").alias("sale_date"), "store_id")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("units"),
                 money.money_sum(F.col("revenue")).alias("revenue"),
                 money.money_sum(F.col("discount_amount")).alias("discount_amount"),
                 money.money_sum(F.col("net_revenue")).alias("net_revenue"),
                 money.money_sum(F.col("cost")).alias("cost"),
                 money.money_sum(F.col("gross_profit")).alias("gross_profit"),
                 F.count_distinct(F.when(F.col("customer_key") != -1, F.col("customer_key"))).alias("customers")))


def sales_summary_day_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales summary per store, written to the summary table (replacing the loaded dates)."""
    run = loaded_sales(spark, tables_dir, "summary-day-store")
    summary = day_store_summary(run.facts(), _stores(run))
    run.wh.write(summary, "sales_summary_day_store", batch_id(cal.QUARTER_LOAD), partition_by=["sale_date"])
    return run.wh.read_replacing("sales_summary_day_store", "sale_date").select(summary.columns)


def month_category_summary(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales per product category with margin over the facts that have a cost."""
    costed = F.col("cost").isNotNull()
    rev_costed = F.sum(F.when(costed, F.col("revenue")))
    gp_costed = F.sum(F.when(costed, F.col("gross_profit")))
    return (facts.join(products.select("product_key", "category"), "product_key")
            .groupBy(month_label(F.col("transaction_date")).alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("bigint").alias("units"),
                 money.money_sum(F.col("revenue")).alias("revenue"),
                 money.money_sum(F.col("net_revenue")).alias("net_revenue"),
                 money.money_sum(F.col("gross_profit")).alias("gross_profit"),
                 F.when(F.coalesce(rev_costed, F.lit(0)) == 0, F.lit(None).cast("double"))
                 .otherwise(F.lit(100.0) * gp_costed.cast("double") / rev_costed.cast("double")).alias("margin_pct")))


def sales_summary_month_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = loaded_sales(spark, tables_dir, "summary-month-category")
    return month_category_summary(run.facts(), run.dims.product)


def year_region_rollup(sales: DataFrame) -> DataFrame:
    """Yearly transactions and net revenue by store region, with year subtotals and a grand total.

    ``sales`` holds year, region, transactions and net_revenue, of single facts or of sums.
    """
    rolled = (sales.rollup("year", "region")
              .agg(F.grouping_id().alias("gid"), F.coalesce(F.sum("transactions"), F.lit(0)).cast("bigint").alias("transactions"),
                   money.money_sum(F.col("net_revenue")).alias("net_revenue")))
    level = F.when(F.col("gid") == 0, "region").when(F.col("gid") == 1, "year").otherwise("all")
    return rolled.select(level.alias("level"), F.col("year").cast("int").alias("year"), "region",
                         "transactions", "net_revenue")


def sales_summary_year_region_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = loaded_sales(spark, tables_dir, "summary-year-region")
    sales = run.facts().join(_stores(run), "store_key")
    return year_region_rollup(sales.select(F.year("transaction_date").alias("year"), "region", F.lit(1).alias("transactions"), "net_revenue"))


def top_products_per_store(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The best-selling products of each store by net revenue (ties by product id)."""
    run = loaded_sales(spark, tables_dir, "top-products")
    per_product = (run.facts().groupBy("store_key", "product_key")
                   .agg(money.to_money(F.sum("net_revenue")).alias("net_revenue"),
                        F.sum("quantity").cast("bigint").alias("units")))
    named = (per_product.join(_stores(run), "store_key")
             .join(run.dims.product.select("product_key", "product_id"), "product_key"))
    top = top_k_per_group(named, ["store_id"], [F.col("net_revenue").desc(), F.col("product_id").asc()], k,
                          salt_col="product_id")
    return top.select("store_id", F.col("rank").cast("int"), "product_id", "net_revenue", "units")


def customer_purchase_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per known customer: purchases, units, net revenue, first and last purchase, stores and current tier."""
    run = loaded_sales(spark, tables_dir, "customer-profile")
    versions = run.dims.customer.select("customer_key", "customer_id")
    per_key = (run.facts().where(F.col("customer_key") != -1)
               .groupBy("customer_key", "store_key")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"), F.sum("net_revenue").alias("r"),
                    F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")))
    profile = (per_key.join(versions, "customer_key")
               .groupBy("customer_id")
               .agg(F.sum("n").alias("transactions"), F.sum("u").cast("bigint").alias("units"),
                    money.to_money(F.sum("r")).alias("net_revenue"),
                    F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
                    F.count_distinct("store_key").alias("stores")))
    tiers = run.dims.current_customers.select("customer_id", "loyalty_tier")
    return profile.join(tiers, "customer_id", "left")


def approx_distinct_customers_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct known customers per store and month, from mergeable sketches."""
    run = loaded_sales(spark, tables_dir, "approx-customers")
    known = run.facts().where(F.col("customer_key") != -1)
    return (known.join(_stores(run), "store_key")
            .groupBy("store_id", month_label(F.col("transaction_date")).alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", HLL_LG_K)).alias("approx_customers")))


def approx_net_revenue_quantiles_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of line net revenue per store (actual line values)."""
    run = loaded_sales(spark, tables_dir, "approx-quantiles")
    q = F.percentile_approx("net_revenue", [0.5, 0.9], QUANTILE_ACCURACY)
    return (run.facts().join(_stores(run), "store_key").groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("store_id", "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def holiday_sales_uplift(spark: SparkSession, tables_dir: str, start=cal.SALES_START, end=cal.SALES_END) -> DataFrame:
    """Each store's mean daily net revenue on holidays against other days of the span (no-sale days count as 0)."""
    run = loaded_sales(spark, tables_dir, "holiday-uplift")
    days = run.dims.date.where((F.col("date") >= day(start)) & (F.col("date") <= day(end)))
    n = days.agg(F.count_if("is_holiday").alias("h"), F.count_if(~F.col("is_holiday")).alias("o")).first()
    holiday_days, other_days = int(n["h"]), int(n["o"])
    per_store = (run.facts().join(F.broadcast(days.select("date_key", "is_holiday")), "date_key")
                 .groupBy("store_key")
                 .agg(F.sum(F.when(F.col("is_holiday"), F.col("net_revenue"))).alias("h_net"),
                      F.sum(F.when(~F.col("is_holiday"), F.col("net_revenue"))).alias("o_net")))
    h_avg = F.try_divide(F.coalesce(F.col("h_net"), F.lit(0)).cast("double"), F.lit(holiday_days).cast("double"))
    o_avg = F.try_divide(F.coalesce(F.col("o_net"), F.lit(0)).cast("double"), F.lit(other_days).cast("double"))
    out = (run.dims.store.select("store_key", "store_id").join(per_store, "store_key", "left")
           .select("store_id", F.lit(holiday_days).cast("int").alias("holiday_days"),
                   (h_avg if holiday_days else F.lit(None).cast("double")).alias("holiday_avg_net"),
                   (o_avg if other_days else F.lit(None).cast("double")).alias("other_avg_net")))
    return out.withColumn("uplift_ratio", F.when(F.col("other_avg_net") == 0, F.lit(None).cast("double"))
                          .otherwise(F.col("holiday_avg_net") / F.col("other_avg_net")))


def list_price_history(catalog: DataFrame) -> DataFrame:
    """Each list price of a product, from when it was set until the next one (NULL for the last)."""
    prices = catalog.select("product_id", "updated_at", F.col("unit_price").alias("list_price")).dropDuplicates(["product_id", "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy("product_id").orderBy("updated_at"))
    return prices.select("product_id", "list_price", F.col("updated_at").alias("valid_from"), following.alias("valid_to"))


def below_list_price(facts: DataFrame, products: DataFrame, history: DataFrame) -> DataFrame:
    """Per month and category: sales with and without a list price, and how far the former fell below it."""
    sold = facts.join(products.select("product_key", "product_id", "category"), "product_key")
    at = F.col("transaction_date")
    in_force = (sold["product_id"] == history["product_id"]) & (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    listed = F.col("list_price").isNotNull()
    total = lambda amount: money.money_sum(F.when(listed, amount))
    return (sold.join(history, in_force, "left").groupBy(month_label(at).alias("month"), "category")
            .agg(F.count_if(listed).alias("listed_sales"), F.count_if(~listed).alias("unlisted_sales"),
                 total(F.col("quantity") * F.col("list_price")).alias("list_value"), total(F.col("revenue")).alias("revenue"), total(F.col("net_revenue")).alias("net_revenue"))
            .withColumn("markdown", money.to_money(F.col("list_value") - F.col("revenue"))))


def sales_below_list_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far sales fell below the list price in force when they were made.

    The product dimension keeps only the latest price, so past ones are stored as a history beside it.
    """
    run = loaded_sales(spark, tables_dir, "below-list-price")
    run.wh.write(list_price_history(Sources(spark, tables_dir).product_catalog), "product_list_prices", batch_id(cal.QUARTER_LOAD))
    return below_list_price(run.facts(), run.dims.product, run.wh.read("product_list_prices", latest_only=True))


def sales_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rejected by the fact load per reason and sale day, with their gross amount."""
    run = loaded_sales(spark, tables_dir, "reject-summary")
    return (run.rejects().groupBy("reject_reason", F.to_date("transaction_date").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("rejected_rows"),
                 money.money_sum(F.col("quantity") * F.col("unit_price")).alias("gross_amount")))


def merge_fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only sales fact load of the quarter into an empty fact table."""
    return sales_run(spark, tables_dir, "merge-fact-sales").facts()


def merge_fact_sales_two_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact load run twice: mid-quarter on what had landed, then quarter end on everything."""
    run = sales_run(spark, tables_dir, "merge-two-loads")
    first = run.src.pos_sales.where(F.col("recorded_at") <= ts(cal.MID_QUARTER_CUTOFF))
    merge_sales(run.wh, first, run.dims, cal.MID_QUARTER_LOAD)
    merge_sales(run.wh, run.src.pos_sales, run.dims, cal.QUARTER_LOAD)
    return read_facts(run.wh)


def transform_sales_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 24-hour data-flow sales load at the last CRM night, one labelled row per input row."""
    run = sales_run(spark, tables_dir, "transform-sales")
    return transform_sales(run.wh, run.src.pos_sales, run.dims, cal.LAST_CRM_NIGHT)
