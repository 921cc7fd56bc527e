"""Jobs compared with the DuckDB SQL that states their result, on the smallest tables."""

import pytest

from shelfwise.compare import differences, duckdb_rows
from shelfwise.oracles import ORDERED, oracle_sql_by_query
from shelfwise.plans import audit, dimension_jobs, extracts, inventory, quality_jobs, sales_reports, staging_gate

JOBS = {
    "monthly_region_net_revenue_profit": sales_reports.monthly_region_net_revenue_profit,
    "sales_summary_day_store": sales_reports.sales_summary_day_store,
    "sales_summary_year_region_rollup": sales_reports.sales_summary_year_region_rollup,
    "top_products_per_store": sales_reports.top_products_per_store,
    "load_store_dimension": dimension_jobs.load_store_dimension,
    "scd1_product_dimension": dimension_jobs.scd1_product_dimension,
    "load_fact_inventory": inventory.load_fact_inventory,
    "build_date_dimension": dimension_jobs.build_date_dimension,
    "effective_supplier_cost": dimension_jobs.effective_supplier_cost_report,
    "supplier_price_alerts": dimension_jobs.supplier_price_alerts,
    "late_sales_extract_gap": extracts.late_sales_extract_gap,
    "pos_extract_catch_up": extracts.pos_extract_catch_up,
    "inventory_turnover_weekly": inventory.inventory_turnover_weekly,
    "sales_summary_month_category": sales_reports.sales_summary_month_category,
    "supplier_cost_changes": dimension_jobs.supplier_cost_changes,
    "customer_change_feed": dimension_jobs.customer_change_feed,
    "changed_customers_since": dimension_jobs.changed_customers_since_report,
    "check_sales_references": quality_jobs.check_sales_references,
    "check_duplicate_keys": quality_jobs.check_duplicate_keys,
    "check_column_limits": quality_jobs.check_column_limits,
    "cross_field_checks": quality_jobs.cross_field_checks,
    "validate_customer_emails": quality_jobs.validate_customer_emails,
    "standardize_customer_phones": quality_jobs.standardize_customer_phones,
    "sales_below_list_price": sales_reports.sales_below_list_price,
    "gate_staged_batches": staging_gate.gate_staged_batches,
    "handle_customer_nulls": quality_jobs.handle_customer_nulls,
    "deduplicate_customers": quality_jobs.deduplicate_customers,
    "mark_invalid_customers": quality_jobs.mark_invalid_customers,
    "dq_issue_log": quality_jobs.dq_issue_log,
    "extract_crm_active_customers": quality_jobs.extract_crm_active_customers,
    "late_arriving_sales_report": audit.late_arriving_sales_report,
    "run_history": audit.run_history,
    "package_failure_rates": audit.package_failure_rates,
    "extract_pos_sales_incremental": extracts.extract_pos_sales_incremental,
    "extract_inventory_snapshot": extracts.extract_inventory_snapshot,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, tiny, odd, name):
    sql = oracle_sql_by_query()[name]
    for tables in (tiny, odd):
        cols, rows = duckdb_rows(sql, tables)
        problems = differences(JOBS[name](spark, tables), rows, cols, ordered=name in ORDERED)
        assert not problems, f"{name} on {tables}: {problems}"
