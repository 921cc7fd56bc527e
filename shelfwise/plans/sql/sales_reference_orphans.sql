SELECT 'store' AS reference, store_id AS missing_value, count(*)::BIGINT AS row_count FROM pos_sales AS s
WHERE NOT EXISTS (SELECT 1 FROM store_master AS m WHERE m.store_id = s.store_id) GROUP BY store_id
UNION ALL
SELECT 'product', product_id, count(*)::BIGINT FROM pos_sales AS s
WHERE NOT EXISTS (SELECT 1 FROM product_catalog AS p WHERE p.product_id = s.product_id) GROUP BY product_id
UNION ALL
SELECT 'customer', customer_id, count(*)::BIGINT FROM pos_sales AS s
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_customers AS c WHERE c.customer_id = s.customer_id)
GROUP BY customer_id
