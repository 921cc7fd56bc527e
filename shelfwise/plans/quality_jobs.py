"""Customer quality jobs and constraint checks over the raw sources.

Each function takes a folder of raw source tables and returns its result. The
checks are single-pass aggregations (partial first), so a hot key or store is
counted by many tasks before the totals meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import cleansing as C
from shelfwise.operators.components import connected_components
from shelfwise.operators.quality import column_limits, duplicate_keys, orphans
from shelfwise.plans import calendar as cal
from shelfwise.plans import customers as cust
from shelfwise.session import new_run_dir
from shelfwise.sinks.warehouse import Warehouse, batch_id
from shelfwise.sources.tables import CRM_COLUMNS, Sources


def _crm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Sources(spark, tables_dir).crm_customers


def validate_customer_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.validate_emails(_crm(spark, tables_dir))


def standardize_customer_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.standardize_phones(_crm(spark, tables_dir))


def handle_customer_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.handle_nulls(_crm(spark, tables_dir).select(*CRM_COLUMNS))


def standardize_customer_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.standardize_addresses(_crm(spark, tables_dir))


def mark_invalid_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.mark_invalid(_crm(spark, tables_dir))


def deduplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cust.deduplicate(_crm(spark, tables_dir).select(*CRM_COLUMNS))


def dq_issue_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue log of the customer rules for the last night's extract, appended to the log table."""
    marked = cust.mark_invalid(cust.extract_of(_crm(spark, tables_dir), cal.LAST_CRM_NIGHT))
    wh = Warehouse(spark, new_run_dir(spark, "dq-issue-log"), fresh=True)
    wh.write(cust.customer_issue_log(marked, cal.QUARTER_EXTRACT), "dq_issue_log", batch_id(cal.QUARTER_EXTRACT))
    return wh.read("dq_issue_log")


def clean_crm_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly customer quality job: writes clean staging and appends the issue log."""
    clean, marked = cust.clean_extract(_crm(spark, tables_dir), cal.LAST_CRM_NIGHT)
    wh = Warehouse(spark, new_run_dir(spark, "clean-crm"), fresh=True)
    batch = batch_id(cal.LAST_CRM_NIGHT)
    wh.write(clean, "crm_clean_staging", batch)
    wh.write(cust.customer_issue_log(marked, cal.QUARTER_EXTRACT), "dq_issue_log", batch)
    return wh.read("crm_clean_staging", latest_only=True).select(clean.columns)


def extract_crm_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full extract of the last night's active customers; staging is replaced, not appended."""
    wh = Warehouse(spark, new_run_dir(spark, "crm-extract"), fresh=True)
    staged = cust.extract_active(_crm(spark, tables_dir), cal.LAST_CRM_NIGHT)
    # Customer staging is a truncate-and-reload table: readers take its latest batch only.
    wh.write(staged, "crm_staging", batch_id(cal.LAST_CRM_NIGHT))
    return wh.read("crm_staging", latest_only=True).select(staged.columns)


def cross_field_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and store rows whose paired dates are out of order (NULL operands pass)."""
    src = Sources(spark, tables_dir)
    customers = (src.crm_customers.where(F.col("last_modified_date") < F.col("created_date"))
                 .select(F.lit("crm_customers").alias("table_name"), F.col("customer_id").alias("row_id"),
                         F.col("extract_timestamp").alias("row_time"), F.lit("modified_before_created").alias("rule")))
    stores = (src.store_master.where(F.col("close_date") <= F.col("open_date"))
              .select(F.lit("store_master").alias("table_name"), F.col("store_id").alias("row_id"),
                      F.col("updated_at").alias("row_time"), F.lit("closed_before_opened").alias("rule")))
    return customers.unionByName(stores)


# Declared maximum lengths (characters) and not-null columns of the staged tables.
CUSTOMER_LENGTHS = {"customer_id": 50, "first_name": 100, "last_name": 100, "full_name": 200, "email": 255,
                    "phone": 50, "address": 255, "city": 100, "state": 50, "zip_code": 20, "country": 50,
                    "loyalty_tier": 50, "segment": 50}
CUSTOMER_NOT_NULL = ["customer_id", "first_name", "last_name", "created_date", "last_modified_date", "is_active"]
PRODUCT_LENGTHS = {"product_id": 50, "product_name": 255, "category": 100, "sub_category": 100, "brand": 100,
                   "color": 50, "size": 50}
PRODUCT_NOT_NULL = ["product_id", "product_name", "category", "unit_price", "is_active"]


def check_column_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of declared maximum lengths and not-null limits per column; values are never truncated."""
    src = Sources(spark, tables_dir)
    crm = src.crm_customers.withColumn("full_name", C.full_name(F.col("first_name"), F.col("last_name")))
    customer = column_limits(crm, "crm_customers", {c: (c, n) for c, n in CUSTOMER_LENGTHS.items()},
                             CUSTOMER_NOT_NULL)
    product = column_limits(src.product_catalog, "product_catalog", {c: (c, n) for c, n in PRODUCT_LENGTHS.items()},
                            PRODUCT_NOT_NULL)
    return customer.unionByName(product)


def check_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values occurring more than once where a key must be unique (exact comparison)."""
    src = Sources(spark, tables_dir)

    def dup(df: DataFrame, table: str, key) -> DataFrame:
        return (duplicate_keys(df.select(key.alias("key_value")), ["key_value"])
                .select(F.lit(table).alias("table_name"), "key_value", "row_count"))

    crm_key = F.concat(F.col("customer_id"), F.lit("|"), F.date_format("extract_timestamp", "yyyy-MM-dd HH:mm:ss"))
    return (dup(src.store_master, "store_master", F.col("store_id"))
            .unionByName(dup(src.product_catalog, "product_catalog", F.col("product_id")))
            .unionByName(dup(src.pos_sales, "pos_sales", F.col("transaction_id")))
            .unionByName(dup(src.crm_customers, "crm_customers", crm_key)))


def check_sales_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store, product and customer ids on sales with no row in their source table, with row counts."""
    src = Sources(spark, tables_dir)
    sales = src.pos_sales

    def refs(name: str, key: str, parent: DataFrame) -> DataFrame:
        return orphans(sales, key, parent, key).select(F.lit(name).alias("reference"), "missing_value", "row_count")

    return (refs("store", "store_id", src.store_master)
            .unionByName(refs("product", "product_id", src.product_catalog))
            .unionByName(refs("customer", "customer_id", src.crm_customers)))


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers linked transitively through a shared valid email or ten-digit phone."""
    rows = cust.with_phone_check(cust.with_email_check(cust.deduplicate(
        cust.extract_of(_crm(spark, tables_dir), cal.LAST_CRM_NIGHT))))
    emails = rows.where(F.col("email_valid") & F.col("email_clean").isNotNull()).select(
        "customer_id", F.concat(F.lit("e:"), F.col("email_clean")).alias("link"))
    phones = rows.where(F.col("phone_ok") & F.col("phone_std").rlike(r"^[0-9]{3}-[0-9]{3}-[0-9]{4}$")).select(
        "customer_id", F.concat(F.lit("p:"), F.col("phone_std")).alias("link"))
    labels = connected_components(rows.select("customer_id"), emails.unionByName(phones), "customer_id", "link")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select("customer_id", F.col("component").alias("cluster_id"),
                                                  "cluster_size")
