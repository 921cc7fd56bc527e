"""Customer data quality: cleansing rules, rule marking, deduplication and the issue log.

The CRM system delivers full extracts every night. These jobs make one extract
fit for the Type 2 customer dimension: blank fields become NULL, emails and
phones are cleaned and checked, addresses are standardised, failing rows are
marked (never dropped), and one row survives per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import cleansing as C
from shelfwise.functions.dates import ts
from shelfwise.operators.dedup import first_per_key
from shelfwise.operators.quality import issue_log
from shelfwise.sources.tables import CRM_COLUMNS, CRM_STRING_COLUMNS

# Quality rules on customer rows, in the order failures are listed.
CUSTOMER_RULES = ["email_format", "phone_format", "modified_before_created", "full_name_length", "name_required"]
FULL_NAME_LIMIT = 200


def extract_of(crm: DataFrame, night: dt.datetime) -> DataFrame:
    """The rows of one nightly extract (the source as it stood that night)."""
    return crm.where(F.col("extract_timestamp") == ts(night))


def handle_nulls(crm: DataFrame) -> DataFrame:
    """Blank or all-white-space strings become NULL; NULL loyalty points default to 0."""
    out = crm.select(*[C.blank_to_null(F.col(c)).alias(c) if c in CRM_STRING_COLUMNS else F.col(c)
                       for c in crm.columns])
    return out.withColumn("loyalty_points", F.coalesce(F.col("loyalty_points"), F.lit(0)))


def with_email_check(df: DataFrame, src: str = "email") -> DataFrame:
    cleaned = C.email_clean(F.col(src))
    return df.withColumn("email_clean", cleaned).withColumn("email_valid", C.email_valid(F.col("email_clean")))


def with_phone_check(df: DataFrame, src: str = "phone") -> DataFrame:
    return df.withColumn("phone_std", C.phone_std(F.col(src))).withColumn("phone_ok", C.phone_ok(F.col(src)))


def validate_emails(crm: DataFrame) -> DataFrame:
    """Cleaned email and whether it is valid (a missing email passes), one row per input row."""
    return with_email_check(crm).select("customer_id", "extract_timestamp", "email", "email_clean", "email_valid")


def standardize_phones(crm: DataFrame) -> DataFrame:
    """Phones in one format, with a flag for those that cannot be standardised."""
    return with_phone_check(crm).select("customer_id", "extract_timestamp", "phone", "phone_std", "phone_ok")


def standardize_addresses(crm: DataFrame) -> DataFrame:
    """Street, city, state and ZIP in one consistent form."""
    return crm.select("customer_id", "extract_timestamp",
                      C.standard_address(F.col("address")).alias("address"),
                      C.standard_city(F.col("city")).alias("city"),
                      C.standard_state(F.col("state")).alias("state"),
                      C.standard_zip(F.col("zip_code")).alias("zip_code"))


def customer_rules(email_valid: Column, phone_ok: Column) -> list[tuple[str, Column]]:
    """(name, check) pairs in rule order; a check that is NULL passes."""
    first, last = F.col("first_name"), F.col("last_name")
    return [
        ("email_format", email_valid),
        ("phone_format", phone_ok),
        ("modified_before_created", ~(F.col("last_modified_date") < F.col("created_date"))),
        ("full_name_length", ~(F.length(C.full_name(first, last)) > FULL_NAME_LIMIT)),
        ("name_required", ~(first.isNull() | last.isNull() | C.is_blank(first) | C.is_blank(last))),
    ]


def mark_invalid(crm: DataFrame) -> DataFrame:
    """Every row, marked with the names of the rules it fails and whether it is valid."""
    checked = with_phone_check(with_email_check(crm))
    failed = C.rule_failures(customer_rules(F.col("email_valid"), F.col("phone_ok")))
    return checked.select("customer_id", "extract_timestamp", failed.alias("failed_rules"),
                          (F.size(failed) == 0).alias("is_valid"))


def deduplicate(crm: DataFrame, rank_by: str = "last_modified_date", one_extract: bool = False) -> DataFrame:
    """One row per (extract, customer): the latest ``rank_by``; ties go to the greatest remaining columns.

    Remaining columns are compared left to right in table order, NULL lowest. The rows of ``one_extract``
    are dealt by customer alone, as the customer dimension needs them.
    """
    keys = ["extract_timestamp", "customer_id"]
    rest = [c for c in CRM_COLUMNS if c not in keys and c != "last_modified_date" and c in crm.columns]
    order = [F.col(rank_by).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in rest]
    return first_per_key(crm, keys[1:] if one_extract else keys, order)


def incoming_customers(crm: DataFrame, night: dt.datetime) -> DataFrame:
    """One night's active customers, one per customer id, with the derived full name."""
    active = extract_of(crm, night).where(F.col("is_active"))
    return deduplicate(active, one_extract=True).withColumn("full_name", C.full_name(F.col("first_name"), F.col("last_name")))


def extract_active(crm: DataFrame, night: dt.datetime) -> DataFrame:
    """Full extract of the active customers of one night with full name and stamp, uncleansed."""
    return (extract_of(crm, night).where(F.col("is_active"))
            .select(*CRM_COLUMNS[:-1], C.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
                    ts(night).alias("extract_timestamp")))


def changed_since(crm: DataFrame, night: dt.datetime, since: dt.datetime) -> DataFrame:
    """Customers of one extract modified after ``since``, ascending by modification time."""
    cols = ["customer_id", "first_name", "last_name", "email", "phone", "last_modified_date"]
    return (extract_of(crm, night).where(F.col("last_modified_date") > ts(since)).select(*cols)
            .orderBy(F.col("last_modified_date").asc(), F.col("customer_id").asc_nulls_first(),
                     *[F.col(c).asc_nulls_first() for c in ["first_name", "last_name", "email", "phone"]]))


def clean_extract(crm: DataFrame, night: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The nightly customer quality job over one extract.

    Returns (clean staging, the extract's rows as given with the rules they fail). Steps in order: blank handling, email
    and phone cleaning, address standardising, rule marking on the same row,
    then one survivor per customer ranked by the original modification time.
    """
    rows = handle_nulls(extract_of(crm, night)).withColumn("__orig_lmd", F.col("last_modified_date"))
    rows = with_phone_check(with_email_check(rows))
    rules = customer_rules(F.col("email_valid"), F.col("phone_ok"))
    marked = rows.withColumn("failed_rules", C.rule_failures(rules))
    cleaned = marked.select(
        "customer_id", "first_name", "last_name", F.col("email_clean").alias("email"),
        F.col("phone_std").alias("phone"),
        C.standard_address(F.col("address")).alias("address"), C.standard_city(F.col("city")).alias("city"),
        C.standard_state(F.col("state")).alias("state"), C.standard_zip(F.col("zip_code")).alias("zip_code"),
        "country", "loyalty_tier", "loyalty_points", "segment", "created_date", "last_modified_date",
        "is_active", "extract_timestamp", "failed_rules", "__orig_lmd",
    )
    survivors = deduplicate(cleaned, rank_by="__orig_lmd").select(
        "customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code",
        "country", "loyalty_tier", "loyalty_points", "segment", "last_modified_date", "is_active", "failed_rules")
    return survivors, mark_invalid(extract_of(crm, night))


def customer_issue_log(marked: DataFrame, identified: dt.datetime) -> DataFrame:
    """Rows affected per failed customer rule, for the issue log."""
    return issue_log(marked, CUSTOMER_RULES, "crm_customers", ts(identified))
