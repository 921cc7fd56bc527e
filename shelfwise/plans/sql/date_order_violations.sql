SELECT 'crm_customers' AS table_name, customer_id AS row_id, extract_timestamp AS row_time,
       'modified_before_created' AS rule
FROM crm_customers WHERE last_modified_date < created_date
UNION ALL
SELECT 'store_master', store_id, updated_at, 'closed_before_opened' FROM store_master WHERE close_date <= open_date
