WITH sales AS (
    SELECT CAST(transaction_date AS DATE) NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31' AS no_date,
           store_id NOT IN (SELECT store_id FROM store_master) AS no_store,
           product_id NOT IN (SELECT product_id FROM product_catalog) AS no_product,
           customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM crm_customers) AS no_customer,
           NOT (quantity > 0 AND unit_price > 0) AS not_positive,
           abs(CAST(quantity AS HUGEINT) * CAST(unit_price * 100 AS HUGEINT)) >= 1000000000000000000 AS too_large
    FROM pos_sales
), sums AS (
    SELECT count_if(no_date) AS dates, count_if(no_store) AS stores, count_if(no_product) AS products, count_if(no_customer) AS customers,
           count_if(not_positive) AS positives, count_if(too_large) AS ranges,
           CASE WHEN count_if(no_date) > 0 THEN 0 ELSE count_if(NOT (no_store OR no_product OR not_positive OR too_large)) END AS loaded
    FROM sales
), stock AS (
    SELECT count_if(out_of_range) AS failing, count_if(NOT out_of_range) AS loaded
    FROM (SELECT coalesce(quantity_on_hand NOT BETWEEN -2147483648 AND 2147483647, false)
                 OR coalesce(quantity_on_order NOT BETWEEN -2147483648 AND 2147483647, false)
                 OR coalesce(reorder_point NOT BETWEEN -2147483648 AND 2147483647, false) AS out_of_range
          FROM inventory_snapshots)
), emails AS (
    SELECT nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email FROM crm_customers
)
SELECT 'pos_sales' AS table_name, 'known_date' AS rule, 'stop' AS policy, dates AS failing_rows, loaded AS loaded_rows FROM sums
UNION ALL SELECT 'pos_sales', 'known_store', 'reject', stores, loaded FROM sums
UNION ALL SELECT 'pos_sales', 'known_product', 'reject', products, loaded FROM sums
UNION ALL SELECT 'pos_sales', 'known_customer', 'default', customers, loaded FROM sums
UNION ALL SELECT 'pos_sales', 'positive', 'reject', positives, loaded FROM sums
UNION ALL SELECT 'pos_sales', 'revenue_range', 'reject', ranges, loaded FROM sums
UNION ALL SELECT 'inventory_snapshots', 'count_range', 'reject', failing, loaded FROM stock
UNION ALL SELECT 'supplier_prices', 'known_cost', 'reject', count_if(unit_cost IS NULL), count(unit_cost) FROM supplier_prices
UNION ALL SELECT 'crm_customers', 'email_format', 'mark',
                 count_if(email IS NOT NULL AND NOT regexp_full_match(email, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')), count(*) FROM emails
