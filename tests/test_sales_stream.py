"""Sales facts loaded from a stream in windows of arrival: files, replays and restarts must not change them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.dates import instant_wall_clock, wall_clock_instant
from shelfwise.plans.sales import merge_reason, resolve_keys, sales_run_dims, with_metrics
from shelfwise.sources.tables import Sources


@pytest.fixture(scope="module")
def dims(spark, tiny):
    return sales_run_dims(spark, tiny)


@pytest.fixture(scope="module")
def sales(spark, tiny):
    """The sales that landed in the last days of March, with their corrections and repeated deliveries."""
    return Sources(spark, tiny).pos_sales.where("recorded_at >= '2024-03-24'").persist()


def loaded_by_hand(sales, dims):
    """Each transaction's latest row in the first window where that row passes all checks."""
    rows = with_metrics(resolve_keys(sales, dims)).select("*", merge_reason().alias("reason")).collect()
    last, out = {}, {}
    for r in rows:
        key = r["transaction_id"], dt.datetime.combine(r["recorded_at"].date(), dt.time())
        if key not in last or r["recorded_at"] > last[key]["recorded_at"]:
            last[key] = r
    for (transaction, window), r in sorted(last.items()):
        if r["reason"] is None and transaction not in out:
            out[transaction] = (window, r["quantity"], r["unit_price"], r["total_amount"])
    return out


def test_wall_clock_instants_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        clock = F.lit("2024-03-10 02:30:00.5").cast("timestamp_ntz")
        row = spark.range(1).select(F.unix_micros(wall_clock_instant(clock)), instant_wall_clock(wall_clock_instant(clock)) == clock).first()
        assert tuple(row) == (1710037800500000, True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
