import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.operators.keys import assign_keys
from shelfwise.plans.extracts import pos_rows_since

SALES = ("transaction_id string, store_id string, product_id string, customer_id string, "
         "transaction_date timestamp_ntz, quantity int, unit_price decimal(18,2), discount decimal(5,2), "
         "total_amount decimal(18,2), recorded_at timestamp_ntz")
BASE = dt.datetime(2024, 1, 1)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.sets(st.text(alphabet="abcXYZ019-", min_size=1, max_size=6), min_size=0, max_size=60),
       parts=st.integers(min_value=1, max_value=9), start=st.integers(min_value=0, max_value=1000))
def test_keys_do_not_depend_on_partitioning(spark, ids, parts, start):
    df = spark.createDataFrame([(i,) for i in ids], "k string").repartition(parts)
    got = sorted(tuple(r) for r in assign_keys(df, ["k"], "key", start_after=start, num_partitions=parts).collect())
    want = [(k, start + n + 1) for n, k in enumerate(sorted(ids))]
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(hours=st.lists(st.tuples(st.integers(0, 200), st.integers(0, 100)), min_size=0, max_size=40),
       cut=st.integers(0, 300))
def test_two_increments_equal_one_extract(spark, hours, cut):
    rows = [(f"t{i}", "S", "P", None, BASE + dt.timedelta(hours=h), 1, Decimal("1.00"), None, Decimal("1.00"),
             BASE + dt.timedelta(hours=h + lag)) for i, (h, lag) in enumerate(hours)]
    sales = spark.createDataFrame(rows, SALES)
    end = BASE + dt.timedelta(hours=400)
    mid = BASE + dt.timedelta(hours=cut)
    once = sorted(r[0] for r in pos_rows_since(sales, BASE - dt.timedelta(days=1), end).collect())
    first = pos_rows_since(sales.where(F.col("transaction_date") <= mid), BASE - dt.timedelta(days=1), end)
    second = pos_rows_since(sales, mid, end)
    twice = sorted(r[0] for r in first.unionByName(second).collect())
    assert once == twice
