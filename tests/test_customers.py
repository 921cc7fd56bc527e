import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions import cleansing as C
from shelfwise.operators.history import validate_scd2
from shelfwise.plans.dimensions import (CUSTOMER_ATTRIBUTES, classify_customers, customer_classified_night,
                                        customer_scd2_night, latest_changes)

NIGHTS = [dt.datetime(2024, 3, 29, 2), dt.datetime(2024, 3, 30, 2), dt.datetime(2024, 3, 31, 2)]
SCHEMA = "customer_id string, " + ", ".join(
    f"{a} {'int' if a == 'loyalty_points' else 'string'}" for a in CUSTOMER_ATTRIBUTES)


def customer(cid, **changes):
    # Made-up customer attributes for the test.
    base = {"full_name": "Ana Diaz", "email": "ana@example.com", "phone": "555-0100", "address": "1 Oak St",
            "city": "Springfield", "state": "IL", "zip_code": "62701", "country": "USA", "segment": "Regular",
            "loyalty_tier": "Gold", "loyalty_points": 10}
    base.update(changes)
    return (cid, *[base[a] for a in CUSTOMER_ATTRIBUTES])


def run_nights(spark, nights_rows, step=customer_scd2_night):
    dim = None
    for night, rows in zip(NIGHTS, nights_rows):
        dim = step(dim, spark.createDataFrame(rows, SCHEMA), night)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    return dim


def test_change_then_same_input_again(spark):
    dim = run_nights(spark, [[customer("c1")], [customer("c1", loyalty_tier="Platinum")],
                             [customer("c1", loyalty_tier="Platinum")]])
    rows = sorted(dim.collect(), key=lambda r: r["customer_key"])
    assert [r["is_current"] for r in rows] == [False, True]
    assert rows[0]["end_date"] == rows[1]["start_date"] == NIGHTS[1]
    assert validate_scd2(dim, "customer_id", "customer_key").count() == 0


def test_null_to_value_zip_only_and_absent_customers(spark):
    dim = run_nights(spark, [
        [customer("c1", email=None), customer("c2"), customer("c3")],
        [customer("c1"), customer("c2", zip_code="62702")],
        [customer("c1"), customer("c2", zip_code="62702")],
    ])
    by_id = {}
    for r in dim.collect():
        by_id.setdefault(r["customer_id"], []).append(r)
    assert len(by_id["c1"]) == 2                     # NULL to a value is a change
    assert len(by_id["c2"]) == 1 and by_id["c2"][0]["zip_code"] == "62701"  # ZIP is not tracked
    assert by_id["c3"][0]["is_current"]              # absent from later nights, stays current
    assert [r["customer_key"] for r in sorted(dim.collect(), key=lambda r: r["customer_key"])] == [1, 2, 3, 4]


def test_phone_change_paths_disagree(spark):
    nights = [[customer("c1")], [customer("c1", phone="555-0199")], [customer("c1", phone="555-0199")]]
    assert run_nights(spark, nights).count() == 2
    assert run_nights(spark, nights, step=customer_classified_night).count() == 1
    current = run_nights(spark, nights[:1], step=customer_classified_night)
    labels = classify_customers(current, spark.createDataFrame(
        [customer("c1", phone="555-0199", segment="VIP"), customer("c2"), customer("c1x"),
         ], SCHEMA)).collect()
    assert {r["customer_id"]: r["change_class"] for r in labels} == {"c1": "fixed", "c2": "new", "c1x": "new"}


def test_cleansing_rules(spark):
    # Made-up contact details covering each rule branch.
    rows = [(" Ana.Diaz@Example.COM ", "(319) 555-0113", "  12  main   STREET , Apt 4", " il ", "2345"),
            ("", "1-319-555-0113 ext", "9 Elm Avenue.", "NY", "12345-6789"),
            ("bad@@x", "555 0113", "Route 66", None, " 0123 "),
            (None, None, None, None, None),
            ("josé@example.com", "12", "4 Birch Rd, Unit 2", "ca", "9")]
    df = spark.createDataFrame(rows, "email string, phone string, address string, state string, zip string")
    out = df.select(C.email_clean(F.col("email")).alias("e"), C.email_valid(C.email_clean(F.col("email"))).alias("ev"),
                    C.phone_std(F.col("phone")).alias("p"), C.phone_ok(F.col("phone")).alias("pk"),
                    C.standard_address(F.col("address")).alias("a"), C.standard_state(F.col("state")).alias("s"),
                    C.standard_zip(F.col("zip")).alias("z")).collect()
    assert tuple(out[0]) == ("ana.diaz@example.com", True, "319-555-0113", True, "12 Main St , Apt 4", "IL", "02345")
    assert tuple(out[1]) == (None, True, "319-555-0113", True, "9 Elm Ave", "NY", "12345-6789")
    assert tuple(out[2]) == ("bad@@x", False, "555-0113", True, "Route 66", None, "00123")
    assert tuple(out[3]) == (None, True, None, True, None, None, None)
    assert tuple(out[4])[:2] == ("josé@example.com", False)
    assert tuple(out[4])[2:] == ("12", False, "4 Birch Rd, Unit 2", "CA", "00009")


def test_latest_changes_compare_the_current_version_with_the_one_before(spark):
    nights = [[customer("A"), customer("B"), customer("C")],
              [customer("A", city="Peoria"), customer("B", loyalty_tier="Silver"), customer("C")],
              [customer("A", city="Joliet", email="new@example.com"), customer("B", loyalty_tier="Silver"), customer("C")]]
    found = {tuple(r) for r in latest_changes(run_nights(spark, nights)).collect()}
    assert found == {("A", NIGHTS[2], "city", "Peoria", "Joliet"), ("A", NIGHTS[2], "email", "ana@example.com", "new@example.com"),
                     ("B", NIGHTS[1], "loyalty_tier", "Gold", "Silver")}
