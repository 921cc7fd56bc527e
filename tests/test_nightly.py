import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import calendar as cal
from shelfwise.plans.nightly import NightlyLoad, StepFailed, warehouse_successive_nights
from shelfwise.plans.sales import read_facts
from shelfwise.session import new_run_dir
from shelfwise.sinks.warehouse import Warehouse
from shelfwise.sources.tables import Sources


def facts_of(wh):
    return sorted(tuple(r) for r in read_facts(wh).drop("load_date").collect())


def test_rerun_after_failure_equals_clean_run(spark, tiny):
    src = Sources(spark, tiny)
    clean = Warehouse(spark, new_run_dir(spark, "nightly-clean"), fresh=True)
    NightlyLoad(spark, src, clean, cal.QUARTER_LOAD).run()

    broken = Warehouse(spark, new_run_dir(spark, "nightly-broken"), fresh=True)
    with pytest.raises(StepFailed):
        NightlyLoad(spark, src, broken, cal.QUARTER_LOAD).run(fail_after="load_sales")
    summary = NightlyLoad(spark, src, Warehouse(spark, broken.root), cal.QUARTER_LOAD).run()
    assert facts_of(Warehouse(spark, broken.root)) == facts_of(clean)
    assert summary.where(F.col("step") == "load_sales").first()["rows"] == read_facts(clean).count()
    events = Warehouse(spark, broken.root).read("run_events")
    assert sorted(r["event_type"] for r in events.collect()) == ["end", "fail", "start"]


def test_successive_nights_load_what_had_landed(spark, tiny):
    rows = {r["transaction_id"]: r for r in warehouse_successive_nights(spark, tiny).collect()}
    src, loaded = Sources(spark, tiny), {}
    sales = sorted(src.pos_sales.distinct().collect(), key=lambda r: r["recorded_at"])
    stores, products = ([tuple(r) for r in t.select(key, "updated_at").collect()]
                        for t, key in ((src.store_master, "store_id"), (src.product_catalog, "product_id")))
    last = dt.datetime.min
    for night in cal.LOAD_NIGHTS:
        known = [{k for k, at in t if at <= night} for t in (stores, products)]
        latest = {r["transaction_id"]: r for r in sales if last < r["recorded_at"] <= night}
        for key, r in latest.items():
            if r["quantity"] > 0 and r["unit_price"] > 0 and r["store_id"] in known[0] and r["product_id"] in known[1]:
                loaded.setdefault(key, (night, r["store_id"], r["product_id"], r["quantity"], r["total_amount"]))
        last = night
    assert {k: (r["load_date"], r["store_id"], r["product_id"], r["quantity"], r["net_revenue"]) for k, r in rows.items()} == loaded
    assert len({r["load_date"] for r in rows.values()}) > 1
    assert all((r["customer_id"] is None) == (r["customer_start"] is None) for r in rows.values())
    assert all(r["customer_start"] <= r["load_date"] for r in rows.values() if r["customer_start"])
