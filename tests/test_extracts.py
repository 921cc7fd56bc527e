import datetime as dt
from decimal import Decimal

from shelfwise.plans.extracts import NightlyPosExtract, catch_up_pos_extract, pos_rows_since
from shelfwise.sinks.warehouse import Warehouse

SALES = ("transaction_id string, store_id string, product_id string, customer_id string, "
         "transaction_date timestamp_ntz, quantity int, unit_price decimal(18,2), discount decimal(5,2), "
         "total_amount decimal(18,2), recorded_at timestamp_ntz")
d = dt.datetime


def row(tid, sold, landed):
    return (tid, "ST-1", "P-1", None, sold, 1, Decimal("1.00"), None, Decimal("1.00"), landed)


ROWS = [row("a", d(2024, 1, 1, 9), d(2024, 1, 1, 9, 5)), row("b", d(2024, 1, 1, 20), d(2024, 1, 2, 2)),
        row("c", d(2024, 1, 1, 8), d(2024, 1, 3, 1)),          # late: sold before the mark when it lands
        row("d", d(2024, 1, 3, 4), d(2024, 1, 5, 7)),          # lands after a night with nothing new
        row("d", d(2024, 1, 3, 4), d(2024, 1, 5, 7)),          # delivered twice on one night
        row("e", d(2024, 1, 5, 6), d(2024, 1, 5, 6)), row("f", d(2024, 1, 5, 6), d(2024, 1, 6, 1, 59))]
NIGHTS = [d(2024, 1, n, 2) for n in range(2, 8)]


def test_catch_up_equals_nightly_loop_with_restart(spark, warehouse):
    sales = spark.createDataFrame(ROWS, SALES)
    NightlyPosExtract(warehouse, sales).run(NIGHTS, stop_after=NIGHTS[2])
    resumed = NightlyPosExtract(Warehouse(spark, warehouse.root), sales)
    resumed.run(NIGHTS)
    resumed.run_night(NIGHTS[3])  # rerunning a finished night replaces it with the same rows
    loop = sorted((r["transaction_id"], r["extract_date"]) for r in resumed.staged().collect())
    batch = sorted((r["transaction_id"], r["extract_date"]) for r in catch_up_pos_extract(sales, NIGHTS).collect())
    assert loop == batch
    assert loop == [("a", NIGHTS[0]), ("b", NIGHTS[0]), ("d", NIGHTS[4]), ("d", NIGHTS[4]),
                    ("e", NIGHTS[4]), ("f", NIGHTS[4])]


def test_row_at_watermark_is_not_extracted(spark):
    sales = spark.createDataFrame(ROWS, SALES)
    got = {r["transaction_id"] for r in pos_rows_since(sales, d(2024, 1, 1, 20), d(2024, 2, 1)).collect()}
    assert got == {"d", "e", "f"}


def test_look_back_stages_late_sales_once(spark, warehouse):
    """With a look-back of two days, the sale that landed late is staged on its night, and nothing is staged twice."""
    sales = spark.createDataFrame(ROWS, SALES)
    NightlyPosExtract(warehouse, sales, look_back=dt.timedelta(days=2)).run(NIGHTS)
    staged = sorted((r["transaction_id"], r["extract_date"]) for r in NightlyPosExtract(warehouse, sales).staged().collect())
    assert staged == [("a", NIGHTS[0]), ("b", NIGHTS[0]), ("c", NIGHTS[1]), ("d", NIGHTS[4]), ("d", NIGHTS[4]), ("e", NIGHTS[4]), ("f", NIGHTS[4])]
