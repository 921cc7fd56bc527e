import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwise.functions import money
from shelfwise.operators import reconcile
from shelfwise.operators.components import connected_components
from shelfwise.operators.dedup import latest_per_key, top_k_per_group
from shelfwise.operators.history import validate_scd2
from shelfwise.operators.keys import assign_keys, deal_in_order, number_rows
from shelfwise.operators.quality import ConstraintViolation, duplicate_keys, orphans, require_unique
from shelfwise.operators.reconcile import compare_by_key, compare_fingerprinted, compare_tables, profile_columns, with_fingerprint
from shelfwise.operators.watermarks import advance_watermarks, seed_state


def test_assign_keys_equals_row_number(spark):
    df = spark.range(0, 5000).select(F.concat(F.lit("id-"), F.lpad((F.col("id") * 7919 % 5000).cast("string"), 6, "0"))
                                     .alias("k")).repartition(13)
    keyed = assign_keys(df, ["k"], "key", start_after=100, num_partitions=7)
    expected = df.select("k", (F.row_number().over(Window.orderBy("k")) + 100).cast("bigint").alias("key"))
    assert sorted(keyed.collect()) == sorted(expected.collect())


def test_assign_keys_empty_input(spark):
    df = spark.range(0).select(F.col("id").cast("string").alias("k"))
    assert assign_keys(df, ["k"], "key").collect() == []


def test_discount_rounds_to_cents_before_net(spark):
    df = spark.createDataFrame([(1, Decimal("10.05"), Decimal("10.00")), (2, Decimal("3.33"), None)],
                               "quantity int, unit_price decimal(18,2), discount decimal(5,2)")
    rev = money.revenue(F.col("quantity"), F.col("unit_price"))
    out = df.select(rev.alias("r"), money.discount_amount(rev, F.col("discount")).alias("d")) \
        .select("r", "d", money.net_of_discount(F.col("r"), F.col("d")).alias("n")).collect()
    assert (out[0]["r"], out[0]["d"], out[0]["n"]) == (Decimal("10.05"), Decimal("1.01"), Decimal("9.04"))
    assert (out[1]["r"], out[1]["d"], out[1]["n"]) == (Decimal("6.66"), None, Decimal("6.66"))


def test_one_shuffle_leaves_the_latest_rows_in_key_order(spark):
    df = spark.createDataFrame([(f"k{i % 50:02d}", i) for i in range(200)], "k string, t int")
    latest = latest_per_key(deal_in_order(df, ["k"], 7), ["k"], "t").persist()
    try:
        assert latest._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        keyed = number_rows(latest.where("t % 50 <> 3"), "key", start_after=10).collect()
        joined = number_rows(latest.where("t % 50 <> 3"), "key", start_after=10, part_rows=20)
        assert joined.rdd.getNumPartitions() == 2 and sorted(joined.collect()) == sorted(keyed)
    finally:
        latest.unpersist()
    kept = [i for i in range(50) if i != 3]
    assert sorted((r["key"], r["k"], r["t"]) for r in keyed) == [(11 + n, f"k{i:02d}", 150 + i) for n, i in enumerate(kept)]


def test_latest_per_key_and_top_k(spark):
    rows = [("a", 1, 5), ("a", 2, 3), ("b", 1, 9), ("b", 1, 9)]
    df = spark.createDataFrame(rows, "k string, t int, v int")
    assert sorted(latest_per_key(df, ["k"], "t").collect()) == [("a", 2, 3), ("b", 1, 9)]
    # One hot group and a few small ones; compare with a brute-force ranking.
    data = [("hot", f"p{i:04d}", (i * 37) % 101) for i in range(800)] + [("cold", "p1", 5), ("cold", "p2", 5)]
    items = spark.createDataFrame(data, "g string, item string, score int")
    top = top_k_per_group(items, ["g"], [F.col("score").desc(), F.col("item").asc()], 10, salt_col="item", buckets=8)
    got = sorted((r["g"], r["rank"], r["item"]) for r in top.collect())
    want = []
    for g in ("hot", "cold"):
        ranked = sorted([d for d in data if d[0] == g], key=lambda d: (-d[2], d[1]))[:10]
        want += [(g, i + 1, d[1]) for i, d in enumerate(ranked)]
    assert got == sorted(want)


def test_connected_components_match_union_find(spark):
    # Made-up records sharing link values; record r9 is alone, one link value is shared by many.
    links = [("r1", "a"), ("r2", "a"), ("r2", "b"), ("r3", "b"), ("r4", "c"), ("r5", "c"), ("r6", "d")]
    links += [(f"h{i:02d}", "hot") for i in range(30)] + [("h05", "e"), ("r6", "e")]
    nodes = sorted({n for n, _ in links} | {"r9"})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_link = {}
    for n, link in links:
        by_link.setdefault(link, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(groups[find(n)]) for n in nodes}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(links, "node string, link string"), "node", "link")
    assert {r["node"]: r["component"] for r in got.collect()} == want


def test_constraint_checks(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert sorted(duplicate_keys(df, ["k"]).collect()) == [("a", 2)]
    try:
        require_unique(df, ["k"], "t")
        raise AssertionError("duplicates must fail")
    except ConstraintViolation:
        pass
    parent = spark.createDataFrame([("a",)], "k string")
    assert sorted(orphans(df, "k", parent, "k").collect()) == [("b", 1)]


def test_validate_scd2_flags_broken_histories(spark):
    t = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [
        ("ok", 1, t[0], t[1], False), ("ok", 2, t[1], None, True),
        ("gap", 3, t[0], t[1], False), ("gap", 4, t[2], None, True),
        ("two", 5, t[0], None, True), ("two", 6, t[1], None, True),
        ("flag", 7, t[0], t[1], True), ("empty", 8, t[2], t[2], False), ("empty", 9, t[2], None, True),
    ]
    dim = spark.createDataFrame(rows, "cid string, k long, start_date timestamp_ntz, end_date timestamp_ntz, "
                                      "is_current boolean")
    got = sorted(tuple(r) for r in validate_scd2(dim, "cid", "k").collect())
    assert got == sorted([("gap", 3, "gap"), ("two", 5, "current_count"), ("two", 5, "overlap"),
                          ("flag", 7, "flag_mismatch"), ("empty", 8, "empty_range")])


def test_reconcile_and_profile(spark):
    left = spark.createDataFrame([("1", "x", 1), ("2", "y", None), ("3", "z", 3)], "id string, a string, b int")
    right = spark.createDataFrame([("1", "x", 1), ("2", "y", 2), ("4", "w", 4)], "id string, a string, b int")
    got = sorted(tuple(r) for r in compare_by_key(left, right, "id", ["a", "b"]).collect())
    assert got == [("2", "changed"), ("3", "missing"), ("4", "extra")]
    prof = {r["column_name"]: r for r in profile_columns(left).collect()}
    assert prof["b"]["null_count"] == 1 and prof["b"]["distinct_count"] == 2 and prof["b"]["max_value"] == "3"


def test_watermarks_never_move_back(spark):
    state = seed_state(spark, [("s", "c", "2024-01-05 00:00:00", "timestamp", dt.datetime(2024, 1, 1)),
                               ("d", "c", "2024-01-05", "date", dt.datetime(2024, 1, 1)),
                               ("e", "c", "2024-01-05", "date", dt.datetime(2024, 1, 1))])
    maxima = spark.createDataFrame([("s", dt.datetime(2024, 1, 3)), ("d", dt.datetime(2024, 2, 1)),
                                    ("e", None), ("unknown", dt.datetime(2030, 1, 1))],
                                   "source_table string, batch_max timestamp_ntz")
    out = {r["source_table"]: r for r in advance_watermarks(state, maxima, dt.datetime(2024, 4, 1)).collect()}
    assert set(out) == {"s", "d", "e"}
    assert out["s"]["watermark_value"] == "2024-01-05 00:00:00" and out["s"]["last_update_date"] == dt.datetime(2024, 1, 1)
    assert out["d"]["watermark_value"] == "2024-02-01" and out["d"]["last_update_date"] == dt.datetime(2024, 4, 1)
    assert out["e"]["watermark_value"] == "2024-01-05"


def test_latest_expired_versions_keep_ties(spark):
    from shelfwise.operators.history import latest_expired_versions
    t = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    dim = spark.createDataFrame([("a", 1, t[1], False), ("a", 2, t[2], False), ("a", 3, t[2], False),
                                 ("a", 4, None, True), ("b", 5, None, True)],
                                "cid string, k long, end_date timestamp_ntz, is_current boolean")
    assert sorted(r["k"] for r in latest_expired_versions(dim, "cid").collect()) == [2, 3]


def test_high_watermark_floor(spark):
    from shelfwise.operators.watermarks import high_watermark
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    assert high_watermark(empty, "ts").first()[0] == dt.datetime(1900, 1, 1)


def test_later_batch_replaces_its_partitions(spark, warehouse):
    first = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)], "d date, v int")
    second = spark.createDataFrame([(dt.date(2024, 1, 2), 20), (dt.date(2024, 1, 3), 30)], "d date, v int")
    warehouse.write(first, "t", "b1", partition_by=["d"])
    warehouse.write(second, "t", "b2", partition_by=["d"])
    got = sorted((r["d"].day, r["v"]) for r in warehouse.read_replacing("t", "d").collect())
    assert got == [(1, 1), (2, 20), (3, 30)]


def test_tables_compared_by_checksums_differ_where_their_rows_do(spark):
    rows = [(str(i), i % 7 if i % 5 else None, "x") for i in range(3000)]
    other = [r for r in rows if r[0] != "17"] + [("new", 1, "x")]
    other[100] = (other[100][0], 99, "x")
    left, right = (spark.createDataFrame(x, "id string, a int, b string") for x in (rows, other))
    assert compare_tables(left, left, "id", ["a", "b"]).count() == 0
    found = sorted(tuple(r) for r in compare_tables(left, right, "id", ["a", "b"]).collect())
    assert found == sorted(tuple(r) for r in compare_by_key(left, right, "id", ["a", "b"]).collect()) == [("101", "changed"), ("17", "missing"), ("new", "extra")]
    assert compare_tables(left.limit(0), right, "id", ["a", "b"]).where("status = 'extra'").count() == len(other)


def test_sides_dealt_by_key_are_compared_without_another_shuffle(spark, monkeypatch):
    monkeypatch.setattr(reconcile, "PARTS", 4)  # so that a few differences are spread over most parts
    sides = [spark.range(400).select("id", (F.col("id") % n).alias("a")).repartition(5, "id") for n in (7, 8)]
    left, right = (with_fingerprint(side, ["id", "a"]).persist() for side in sides)
    try:
        found = compare_fingerprinted(left, right, "id", ["a"])
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan.split("InMemoryRelation")[0]
        assert {r["id"] for r in found.collect()} == {i for i in range(400) if i % 7 != i % 8}
    finally:
        left.unpersist()
        right.unpersist()
