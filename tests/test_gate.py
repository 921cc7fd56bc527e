"""The gate before a load: what stops, what is put aside, what gets defaults, and what is only marked."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.gate import Rule, load_through_gate
from shelfwise.operators.quality import column_limits, fits_decimal


@pytest.fixture()
def staged(spark):
    return spark.createDataFrame([("a", "s1", "c1", 1), ("b", "s9", "c9", 1), ("c", "s1", None, -1), ("d", "s9", "c1", -1), ("e", None, "c1", None), ("a", "s1", "c1", 1)],
                                 "id string, store string, customer string, n int")


def rules(spark, positive="reject"):
    known = lambda *values: spark.createDataFrame([(v,) for v in values], "value string")
    return [Rule("store", "reject", key=F.col("store"), known=known("s1", "s1", None)),
            Rule("customer", "default", key=F.col("customer"), known=known("c1"), optional=True, defaults={"customer_key": F.lit(-1)}),
            Rule("positive", positive, passes=F.col("n") > 0)]


def test_each_policy(spark, warehouse, staged):
    report = load_through_gate(warehouse, "t", staged, rules(spark), "1", "id")
    assert [tuple(r) for r in report.collect()] == [("t", "store", "reject", 3, 2), ("t", "customer", "default", 1, 2), ("t", "positive", "reject", 2, 2)]
    put_aside = {r["id"]: r["failed_rules"] for r in warehouse.read("t_quarantine").collect()}
    assert put_aside == {"b": ["store", "customer"], "c": ["positive"], "d": ["store", "positive"], "e": ["store"]}
    assert [(r["id"], r["customer_key"]) for r in warehouse.read("t_checked").collect()] == [("a", None)] * 2


def test_marked_rows_and_unknown_customers_load(spark, warehouse, staged):
    load_through_gate(warehouse, "t", staged, rules(spark, "mark")[1:], "1", "id")
    loaded = {r["id"]: (r["customer_key"], r["failed_rules"]) for r in warehouse.read("t_checked").collect()}
    assert loaded == {"a": (None, []), "b": (-1, ["customer"]), "c": (None, ["positive"]), "d": (None, ["positive"]), "e": (None, [])}


def test_a_failed_stop_rule_loads_nothing(spark, warehouse, staged):
    report = load_through_gate(warehouse, "t", staged, rules(spark, "stop"), "1", "id").collect()
    assert {r["loaded_rows"] for r in report} == {0} and warehouse.read("t_checked") is None
    assert warehouse.read("t_quarantine").count() == 4
    passing = load_through_gate(warehouse, "t", staged.where("n > 0"), rules(spark, "stop"), "2", "id").collect()
    assert {r["loaded_rows"] for r in passing} == {2}


def test_rules_need_a_policy_and_one_check():
    for wrong in ({"policy": "ignore", "passes": F.lit(True)}, {"policy": "stop"}):
        with pytest.raises(ValueError):
            Rule("x", **wrong)


def test_decimal_ranges(spark):
    rows = spark.sql("SELECT * FROM VALUES (9999.994BD), (9999.995BD), (-10000BD), (NULL) AS t(v)")
    assert [r[0] for r in rows.select(fits_decimal(F.col("v"), 6, 2)).collect()] == [True, False, False, None]
    assert [tuple(r) for r in column_limits(rows, "t", {}, ["v"], {"v": (6, 2)}).collect()] == [("t", "v", "null", 1), ("t", "v", "out_of_range", 2)]
