import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.plans import calendar as cal
from shelfwise.plans.customer_value import customer_value_all_channels
from shelfwise.plans.sales import merge_sales, read_facts
from shelfwise.plans.sales_reports import day_store_summary, sales_run
from shelfwise.plans.summaries import DAY_STORE_COLUMNS, refresh_sales_summaries, refresh_summary_tables


def test_refreshed_summary_equals_one_built_anew(spark, small):
    got = refresh_summary_tables(spark, small).collect()
    run = sales_run(spark, small, "anew")
    first = run.src.pos_sales.where(F.col("recorded_at") <= F.lit(str(cal.MID_QUARTER_CUTOFF)).cast("timestamp_ntz"))
    merge_sales(run.wh, first, run.dims, cal.MID_QUARTER_LOAD)
    merge_sales(run.wh, run.src.pos_sales, run.dims, cal.QUARTER_LOAD)
    facts = read_facts(run.wh)
    loads = facts.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(F.max("load_date").alias("refreshed_at"))
    anew = day_store_summary(facts, run.dims.store).join(loads, "sale_date").select(*DAY_STORE_COLUMNS)
    assert Counter(got) == Counter(anew.collect())
    assert {r["refreshed_at"] for r in got} == {cal.MID_QUARTER_LOAD, cal.QUARTER_LOAD}


def test_scores_count_customers_with_less(spark, small, odd):
    for tables in (small, odd):
        rows = customer_value_all_channels(spark, tables).collect()
        assert rows and len({r["customer_id"] for r in rows}) == len(rows)
        for name, value in (("recency_score", lambda r: r["last_purchase"]), ("frequency_score", lambda r: r["store_purchases"] + r["web_purchases"]),
                            ("monetary_score", lambda r: r["store_net"] + r["web_net"])):
            smaller, below = {}, 0
            for v, n in sorted(Counter(map(value, rows)).items()):
                smaller[v], below = below, below + n
            assert all(r[name] == 1 + 5 * smaller[value(r)] // len(rows) for r in rows)
