"""Physical plan checks: filters reach the scan, lookups never cross join, no Python in the data path."""

import contextlib
import datetime as dt
import io

from shelfwise.operators.dedup import latest_per_key
from shelfwise.plans.extracts import pos_rows_since
from shelfwise.plans.sales import merge_reason, resolve_keys, sales_run_dims, sorted_facts, with_metrics
from shelfwise.sources.tables import POS_SALES_COLUMNS, Sources

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_extract_pushes_filters_and_prunes_columns(spark, tiny):
    sales = Sources(spark, tiny).pos_sales
    text = plan_text(pos_rows_since(sales, dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1, 2)).select("transaction_id"))
    assert "LessThanOrEqual(recorded_at" in text and "GreaterThan(transaction_date" in text
    assert "ReadSchema: struct<transaction_id:string,transaction_date:timestamp_ntz,recorded_at:timestamp_ntz>" in text


def test_merge_plan_has_no_cross_join_or_python(spark, tiny):
    dims = sales_run_dims(spark, tiny)
    sales = Sources(spark, tiny).pos_sales.select(*POS_SALES_COLUMNS, "recorded_at")
    labelled = with_metrics(resolve_keys(latest_per_key(sales, ["transaction_id"], "recorded_at"), dims))
    text = plan_text(labelled.withColumn("reason", merge_reason()))
    assert not [f for f in FORBIDDEN if f in text]
    assert "BroadcastHashJoin" in text           # date and store lookups are broadcast
    assert "WindowGroupLimit" in text            # the latest row per id is cut before the shuffle


def test_facts_are_written_from_where_they_stand(spark, tiny):
    text = plan_text(sorted_facts(Sources(spark, tiny).pos_sales.selectExpr("*", "1 AS date_key", "1 AS store_key")))
    assert "Sort" in text and "Exchange" not in text
