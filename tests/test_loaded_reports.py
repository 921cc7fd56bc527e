"""Reports on a warehouse that is already loaded."""


from shelfwise.plans import sales_reports
from shelfwise.plans.sales import SalesRun
from shelfwise.session import LOADED_CONF, new_run_dir
from shelfwise.sinks.warehouse import Warehouse


def test_reports_read_the_loaded_warehouse(spark, tiny):
    wh = Warehouse(spark, new_run_dir(spark, "loaded"), fresh=True)
    run = SalesRun(spark, tiny, wh)
    run.facts()
    commits = len(wh.batches("fact_sales")), len(wh.batches("dim_customer"))
    want = sales_reports.monthly_region_report(run.facts(), run.dims.store.select("store_key", "region")).collect()
    spark.conf.set(LOADED_CONF, wh.root)
    try:
        # The folder of landed tables is never opened.
        found = sales_reports.monthly_region_net_revenue_profit(spark, "/nowhere")
        assert sorted(map(str, found.collect())) == sorted(map(str, want)) and want
        for report in (sales_reports.sales_summary_month_category, sales_reports.top_products_per_store, sales_reports.sales_reject_summary, sales_reports.customer_purchase_profile):
            assert report(spark, "/nowhere").count() > 0
    finally:
        spark.conf.unset(LOADED_CONF)
    again = Warehouse(spark, wh.root)
    assert (len(again.batches("fact_sales")), len(again.batches("dim_customer"))) == commits
