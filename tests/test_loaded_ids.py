"""Loaded ids in buckets: later loads meet them in place, and only committed ones count."""

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.plans.inventory import with_trailing_sales
from shelfwise.sinks.loaded_ids import LoadedIds
from shelfwise.sinks.warehouse import Warehouse
from test_plans import plan_text


def ids_of(df):
    return sorted(r["id"] for r in df.collect())


def test_only_committed_ids_of_other_batches_count(spark, warehouse):
    batch = lambda *ids: spark.createDataFrame([(x,) for x in ids], "id string")
    rows = batch("a", "b", "c", "d", None)
    loaded = LoadedIds(warehouse, "facts", "id", buckets=4)
    assert len(ids_of(loaded.without_loaded(rows.dropna(), "1"))) == 4
    loaded.add(batch("a", "b"), "1")
    assert ids_of(loaded.without_loaded(rows.dropna(), "2")) == ["a", "b", "c", "d"]  # its facts never came
    loaded.add(batch("a"), "1")
    warehouse.write(batch("a"), "facts", "1")
    loaded.add(batch("c"), "2")
    warehouse.write(batch("c"), "facts", "2")
    again = LoadedIds(Warehouse(spark, warehouse.root), "facts", "id")
    assert again.buckets == 4
    assert ids_of(again.without_loaded(rows.dropna(), "3")) == ["b", "d"]
    assert ids_of(again.without_loaded(rows.dropna(), "1")) == ["a", "b", "d"]  # a rerun may load its own again


def test_ids_are_taken_from_facts_when_the_next_load_needs_them(spark, warehouse):
    batch = lambda *ids: spark.createDataFrame([(x,) for x in ids], "id string")
    rows, loaded = batch("a", "b", "c"), LoadedIds(warehouse, "facts", "id", buckets=4)
    warehouse.write(batch("a", "b"), "facts", "1")
    loaded.catch_up("1")
    assert warehouse.batches(loaded.table) == []  # a rerun needs no ids of its own
    loaded.catch_up("2")
    assert ids_of(loaded.without_loaded(rows, "2")) == ["c"]
    warehouse.write(batch("b"), "facts", "1")
    loaded.catch_up("2")
    assert ids_of(loaded.without_loaded(rows, "2")) == ["a", "c"]  # as its rerun left them
    kept = warehouse.batches(loaded.table)
    loaded.catch_up("2")
    assert warehouse.batches(loaded.table) == kept


def test_past_ids_are_not_shuffled(spark, warehouse):
    ids = spark.range(1000).select(F.col("id").cast("string").alias("id"))
    loaded = LoadedIds(warehouse, "facts", "id", buckets=4)
    loaded.add(ids, "1")
    warehouse.write(ids, "facts", "1")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        text = plan_text(loaded.without_loaded(ids, "2"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    tree = text.split("\n\n")[0]
    assert "SortMergeJoin" in tree and tree.count("Exchange") == 1  # that of the new batch


def test_trailing_sales_sum_the_days_of_each_window(spark):
    day = dt.date(2024, 3, 10)
    facts = spark.createDataFrame([(1, 1, dt.datetime.combine(day - dt.timedelta(days=k), dt.time(23, 59)), 10**k) for k in range(5)]
                                  + [(2, 1, dt.datetime.combine(day, dt.time()), 7)], "store_key long, product_key long, transaction_date timestamp_ntz, quantity int")
    stock = spark.createDataFrame([(1, 1, day), (1, 1, day), (1, 1, day - dt.timedelta(days=3)), (1, 1, day + dt.timedelta(days=9)), (2, 1, day), (3, 1, day)],
                                  "store_key long, product_key long, snapshot_date date")
    found = with_trailing_sales(stock, facts, 3, {"units": "quantity"})
    assert sorted((r["store_key"], r["snapshot_date"].day, r["units"]) for r in found.fillna(-1).collect()) == [
        (1, 7, 11000), (1, 10, 111), (1, 10, 111), (1, 19, -1), (2, 10, 7), (3, 10, -1)]
