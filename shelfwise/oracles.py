"""DuckDB SQL that states what some jobs return, for comparing the Spark jobs against.

Each statement reads the raw source tables as views named after them. The SQL
files sit beside the job code in ``plans/sql``, named for what they compute; a
statement may start with a shared common-table-expression file.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"

# Job name -> SQL files whose concatenation computes its result.
ORACLE_FILES: dict[str, list[str]] = {
    "monthly_region_net_revenue_profit": ["sales_facts_cte.sql", "monthly_region_net_revenue_profit.sql"],
    "sales_summary_day_store": ["sales_facts_cte.sql", "sales_summary_day_store.sql"],
    "sales_summary_month_category": ["sales_facts_cte.sql", "sales_summary_month_category.sql"],
    "sales_summary_year_region_rollup": ["sales_facts_cte.sql", "sales_summary_year_region_rollup.sql"],
    "sales_reject_summary": ["sales_facts_cte.sql", "sales_reject_summary.sql"],
    "top_products_per_store": ["sales_facts_cte.sql", "top_products_per_store.sql"],
    "holiday_sales_uplift": ["sales_facts_cte.sql", "holiday_sales_uplift.sql"],
    "customer_purchase_profile": ["sales_facts_cte.sql", "customer_purchase_profile.sql"],
    "load_store_dimension": ["store_dimension.sql"],
    "build_date_dimension": ["date_dimension.sql"],
    "effective_supplier_cost": ["effective_supplier_cost.sql"],
    "supplier_cost_changes": ["supplier_cost_changes.sql"],
    "check_sales_references": ["sales_reference_orphans.sql"],
    "check_duplicate_keys": ["duplicate_keys.sql"],
    "check_column_limits": ["column_limit_violations.sql"],
    "cross_field_checks": ["date_order_violations.sql"],
    "late_arriving_sales_report": ["late_arriving_sales.sql"],
    "run_history": ["run_history_cte.sql", "run_history_select.sql"],
    "package_failure_rates": ["run_history_cte.sql", "package_failure_rates.sql"],
    "validate_customer_emails": ["customer_emails.sql"],
    "standardize_customer_phones": ["customer_phones.sql"],
    "handle_customer_nulls": ["customer_blank_fields.sql"],
    "deduplicate_customers": ["customer_survivors.sql"],
    "changed_customers_since": ["customers_changed_since.sql"],
    "extract_crm_active_customers": ["active_customer_extract.sql"],
    "extract_pos_sales_incremental": ["pos_incremental_extract.sql"],
    "extract_inventory_snapshot": ["inventory_day_extract.sql"],
    "customer_change_feed": ["customer_net_changes.sql"],
    "pos_extract_catch_up": ["nightly_marks_cte.sql", "nightly_pos_staging.sql"],
    "late_sales_extract_gap": ["nightly_marks_cte.sql", "unstaged_sales.sql"],
    "supplier_price_alerts": ["supplier_price_rises.sql"],
    "inventory_turnover_weekly": ["sales_facts_cte.sql", "product_dimension_cte.sql", "inventory_facts_cte.sql",
                                  "weekly_stock_turns.sql"],
    "scd1_product_dimension": ["sales_facts_cte.sql", "product_dimension_cte.sql", "product_dimension.sql"],
    "load_fact_inventory": ["sales_facts_cte.sql", "product_dimension_cte.sql", "inventory_facts_cte.sql",
                            "inventory_facts.sql"],
    "inventory_summary": ["sales_facts_cte.sql", "product_dimension_cte.sql", "inventory_facts_cte.sql",
                          "inventory_store_totals.sql"],
    "low_stock_alerts": ["sales_facts_cte.sql", "product_dimension_cte.sql", "inventory_facts_cte.sql",
                         "low_stock_latest.sql"],
    "mark_invalid_customers": ["customer_rule_failures_cte.sql", "customer_rule_marks.sql"],
    "dq_issue_log": ["customer_rule_failures_cte.sql", "customer_issue_log.sql"],
    "sales_below_list_price": ["sales_facts_cte.sql", "sales_below_list_price.sql"],
    "gate_staged_batches": ["staging_rule_failures.sql"],
    "nightly_pos_extract_replay": ["nightly_marks_cte.sql", "nightly_pos_staging.sql"],
}

# Jobs whose row order is part of the result.
ORDERED = {"changed_customers_since"}


def oracle_sql_by_query() -> dict[str, str]:
    return {name: "\n".join((SQL_DIR / f).read_text() for f in files) for name, files in ORACLE_FILES.items()}
