"""Cases that once gave wrong results: time zones, empty results, reruns, late sales, extreme counts."""

import datetime as dt
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.plans import calendar as cal
from shelfwise.plans.nightly import NightlyLoad
from shelfwise.plans.sales import merge_reason
from shelfwise.sources.jdbc import bind
from shelfwise.sources.tables import Sources


def test_time_literals_do_not_depend_on_the_process_time_zone():
    code = ("from shelfwise.session import build_session; from shelfwise.functions.dates import ts; "
            "print('got', build_session('local[1]').range(1).select(ts('2024-04-01 03:00:00.000001').cast('string')).first()[0])")
    env = os.environ | {"TZ": "America/New_York", "PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120).stdout
    assert "got 2024-04-01 03:00:00.000001" in out


def test_a_table_without_rows_reads_as_empty(spark, warehouse):
    rows = spark.createDataFrame([(1, "a")], "id int, month string").where("id > 1")
    warehouse.write(rows, "nothing", "20240101T000000", partition_by=["month"])
    assert warehouse.read("nothing").schema.names == ["id", "month"]
    assert warehouse.read("nothing").count() == 0
    assert warehouse.read("never_written") is None


def test_unknown_quantity_or_price_is_rejected(spark):
    rows = spark.createDataFrame([(None, 1.0), (1, None), (0, 1.0), (1, 1.0)], "quantity int, unit_price double")
    keys = {k: F.lit(1) for k in ("store_key", "product_key", "date_key")}
    assert [r[0] for r in rows.withColumns(keys).select(merge_reason()).collect()] == ["non_positive"] * 3 + [None]


def test_bound_values_are_not_searched_for_placeholders():
    assert bind("a = :a and b = :b", {"a": ":b", "b": 2}) == "a = ':b' and b = 2"


def test_a_long_chain_is_one_component(spark):
    n = 300
    nodes = spark.range(n).withColumnRenamed("id", "node")
    links = nodes.select("node", F.explode(F.array("node", F.col("node") + 1)).alias("link"))
    assert connected_components(nodes, links, "node", "link").select("component").distinct().collect() == [(0,)]


def test_sales_that_land_late_are_extracted_on_the_next_night(spark, tiny, warehouse):
    src, nights = Sources(spark, tiny), (dt.datetime(2024, 2, 15, 3), cal.QUARTER_LOAD)
    staged = sum(NightlyLoad(spark, src, warehouse, night).extract_pos() for night in nights)
    assert staged == src.pos_sales.where(F.col("recorded_at") <= F.lit(str(nights[-1])).cast("timestamp_ntz")).count()
