"""Raw source tables of the retail chain, as the nightly load receives them.

Each source lands as one Parquet table named after it. Readers select columns by
name so that Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column order of each source table; jobs that keep "all columns" use these.
POS_SALES_COLUMNS = [
    "transaction_id", "store_id", "product_id", "customer_id", "transaction_date",
    "quantity", "unit_price", "discount", "total_amount",
]
CRM_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
    "zip_code", "country", "loyalty_tier", "loyalty_points", "segment", "created_date",
    "last_modified_date", "is_active", "extract_timestamp",
]
CRM_STRING_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
    "zip_code", "country", "loyalty_tier", "segment",
]
STORE_COLUMNS = [
    "store_id", "store_name", "address", "city", "state", "zip_code", "country", "region",
    "store_format", "open_date", "close_date", "is_active", "square_footage", "manager_name",
]
PRODUCT_COLUMNS = [
    "product_id", "product_name", "category", "sub_category", "brand", "unit_price", "color",
    "size", "weight", "is_active",
]
INVENTORY_COLUMNS = [
    "store_id", "product_id", "quantity_on_hand", "quantity_on_order", "last_restock_date",
    "reorder_point", "snapshot_date", "extract_date",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed source table from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


class Sources:
    """The landed source tables of one load, read lazily from a folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def pos_sales(self) -> DataFrame:
        return self.table("pos_sales")

    @property
    def store_master(self) -> DataFrame:
        return self.table("store_master")

    @property
    def product_catalog(self) -> DataFrame:
        return self.table("product_catalog")

    @property
    def supplier_prices(self) -> DataFrame:
        return self.table("supplier_prices")

    @property
    def inventory_snapshots(self) -> DataFrame:
        return self.table("inventory_snapshots")

    @property
    def crm_customers(self) -> DataFrame:
        return self.table("crm_customers")

    @property
    def order_payloads(self) -> DataFrame:
        return self.table("order_payloads")

    @property
    def run_events(self) -> DataFrame:
        return self.table("run_events")

    @property
    def crm_change_log(self) -> DataFrame:
        return self.table("crm_change_log")

    @property
    def holiday_calendar(self) -> DataFrame:
        return self.table("holiday_calendar")
