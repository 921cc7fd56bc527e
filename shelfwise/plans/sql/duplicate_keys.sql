SELECT 'store_master' AS table_name, store_id AS key_value, count(*)::BIGINT AS row_count
FROM store_master GROUP BY store_id HAVING count(*) > 1
UNION ALL
SELECT 'product_catalog', product_id, count(*)::BIGINT FROM product_catalog GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'pos_sales', transaction_id, count(*)::BIGINT FROM pos_sales GROUP BY transaction_id HAVING count(*) > 1
UNION ALL
SELECT 'crm_customers', customer_id || '|' || strftime(extract_timestamp, '%Y-%m-%d %H:%M:%S'), count(*)::BIGINT
FROM crm_customers GROUP BY 2 HAVING count(*) > 1
