SELECT customer_id, extract_timestamp, failed_rules, len(failed_rules) = 0 AS is_valid FROM marked
