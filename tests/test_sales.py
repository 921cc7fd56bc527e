import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.plans.sales import Dimensions, merge_sales, read_facts, transform_sales

AS_OF = dt.datetime(2024, 4, 1, 3)
SALES = ("transaction_id string, store_id string, product_id string, customer_id string, "
         "transaction_date timestamp_ntz, quantity int, unit_price decimal(18,2), discount decimal(5,2), "
         "total_amount decimal(18,2), recorded_at timestamp_ntz")


def dims(spark):
    # Made-up dimension rows: two stores, two products (one without cost), one customer.
    date = spark.createDataFrame([(20240301 + i, dt.date(2024, 3, 1 + i)) for i in range(31)], "date_key int, date date")
    store = spark.createDataFrame([(1, "ST-1"), (2, "ST-2")], "store_key long, store_id string")
    product = spark.createDataFrame([(1, "P-1", Decimal("2.00"), True), (2, "P-2", None, True)],
                                    "product_key long, product_id string, unit_cost decimal(18,2), is_current boolean")
    customer = spark.createDataFrame([(7, "C-1", True)], "customer_key long, customer_id string, is_current boolean")
    return Dimensions(date=date, store=store, product=product, customer=customer)


def sale(tid, store="ST-1", product="P-1", cust="C-1", when=dt.datetime(2024, 3, 5, 10), qty=2, price="10.05",
         disc="10.00", total="18.09", rec=dt.datetime(2024, 3, 5, 11)):
    return (tid, store, product, cust, when, qty, Decimal(price), None if disc is None else Decimal(disc),
            Decimal(total), rec)


def test_merge_rules_and_rerun(spark, warehouse):
    rows = [sale("T1"), sale("T2", cust=None, disc=None), sale("T3", cust="C-unknown"),
            sale("T4", when=dt.datetime(2024, 3, 6, 23, 59, 59)), sale("T5", qty=0), sale("T6", price="-1.00"),
            sale("T7", store="st-1"), sale("T8", product="P-9"), sale("T9", product="P-2"),
            sale("T1", rec=dt.datetime(2024, 3, 5, 11)), sale("TA", qty=1, rec=dt.datetime(2024, 3, 5, 9)),
            sale("TA", qty=3, total="27.14", rec=dt.datetime(2024, 3, 7, 9))]
    staged = spark.createDataFrame(rows, SALES)
    counts = merge_sales(warehouse, staged, dims(spark), AS_OF)
    assert counts == {"input": 12, "facts": 6, "rejects": 4, "skipped": 2}
    facts = {r["transaction_id"]: r for r in read_facts(warehouse).collect()}
    assert [facts[t]["sales_key"] for t in sorted(facts)] == [1, 2, 3, 4, 5, 6]
    assert facts["T1"]["discount_amount"] == Decimal("2.01") and facts["T1"]["net_revenue"] == Decimal("18.09")
    assert facts["T1"]["cost"] == Decimal("4.00") and facts["T1"]["gross_profit"] == Decimal("16.10")
    assert facts["T2"]["customer_key"] == -1 and facts["T2"]["discount_amount"] is None
    assert facts["T3"]["customer_key"] == -1 and facts["T1"]["customer_key"] == 7
    assert facts["T4"]["date_key"] == 20240306
    assert facts["T9"]["cost"] is None and facts["T9"]["gross_profit"] is None
    assert facts["TA"]["quantity"] == 3
    reasons = {r["transaction_id"]: r["reject_reason"] for r in warehouse.read("sales_rejects").collect()}
    assert reasons == {"T5": "non_positive", "T6": "non_positive", "T7": "unknown_store", "T8": "unknown_product"}
    again = merge_sales(warehouse, staged, dims(spark), dt.datetime(2024, 4, 2, 3))
    assert again["facts"] == 0 and read_facts(warehouse).count() == 6


def test_windowed_merge_equals_sequential_windows(spark, warehouse):
    from shelfwise.session import new_run_dir
    from shelfwise.sinks.warehouse import Warehouse
    d = dt.datetime
    rows = [sale("A", qty=0, rec=d(2024, 3, 5, 1)), sale("A", rec=d(2024, 3, 6, 1)), sale("A", rec=d(2024, 3, 7, 1)),
            sale("B", rec=d(2024, 3, 5, 2)), sale("B", qty=5, rec=d(2024, 3, 5, 3)), sale("C", rec=d(2024, 3, 7, 5)),
            sale("D", store="zz", rec=d(2024, 3, 5, 4)), sale("D", store="zz", rec=d(2024, 3, 6, 4))]
    staged = spark.createDataFrame(rows, SALES).withColumn(
        "window_start", F.window("recorded_at", "1 day").start.cast("timestamp_ntz"))
    merge_sales(warehouse, staged, dims(spark), AS_OF, slice_col="window_start",
                slice_width=dt.timedelta(days=1), batch="b1")
    together = sorted((r["transaction_id"], r["sales_key"], r["quantity"]) for r in read_facts(warehouse).collect())
    seq = Warehouse(spark, new_run_dir(spark, "seq"), fresh=True)
    for i, day in enumerate([d(2024, 3, 5), d(2024, 3, 6), d(2024, 3, 7)]):
        part = staged.where(F.col("window_start") == F.lit(day)).drop("window_start")
        merge_sales(seq, part, dims(spark), day + dt.timedelta(days=1))
    one_by_one = sorted((r["transaction_id"], r["sales_key"], r["quantity"]) for r in read_facts(seq).collect())
    assert together == one_by_one == [("A", 2, 2), ("B", 1, 5), ("C", 3, 2)]


def test_trailing_day_load_labels_rows_and_writes_rejects_to_a_file(spark, warehouse):
    as_of = dt.datetime(2024, 3, 6, 10)
    rows = [sale("T1", total="99.00"), sale("T2", store="ST-9"), sale("T3", product="P-9"), sale("T4", qty=0),
            sale("T5", when=dt.datetime(2024, 3, 5, 9, 59, 59)), sale("T6", when=dt.datetime(2024, 4, 1, 9))]
    found = {r["transaction_id"]: r for r in transform_sales(warehouse, spark.createDataFrame(rows, SALES), dims(spark), as_of).collect()}
    assert {t: r["status"] for t, r in found.items()} == {
        "T1": "loaded", "T2": "unknown_store", "T3": "unknown_product", "T4": "invalid", "T6": "unknown_date"}
    loaded = found["T1"]
    assert (loaded["revenue"], loaded["discount_amount"], loaded["net_revenue"]) == (Decimal("20.10"), Decimal("2.01"), Decimal("18.09"))
    assert [(r["sales_key"], r["transaction_id"]) for r in warehouse.read("fact_sales_flow").collect()] == [(1, "T1")]
    folder = f"{warehouse.root}/reject_files/sales/run_date=2024-03-06"
    for _ in range(2):
        rejects = spark.read.option("header", True).csv(folder)
        assert rejects.columns[0] == "reason"
        assert sorted((r["transaction_id"], r["reason"]) for r in rejects.collect()) == [
            ("T2", "unknown_store"), ("T3", "unknown_product"), ("T4", "invalid"), ("T6", "unknown_date")]
        transform_sales(warehouse, spark.createDataFrame(rows, SALES), dims(spark), as_of)
