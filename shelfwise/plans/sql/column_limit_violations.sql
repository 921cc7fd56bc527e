SELECT * FROM (
SELECT 'crm_customers' AS table_name, 'customer_id' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(customer_id) > 50
UNION ALL
SELECT 'crm_customers' AS table_name, 'first_name' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(first_name) > 100
UNION ALL
SELECT 'crm_customers' AS table_name, 'last_name' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(last_name) > 100
UNION ALL
SELECT 'crm_customers' AS table_name, 'full_name' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(first_name || ' ' || last_name) > 200
UNION ALL
SELECT 'crm_customers' AS table_name, 'email' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(email) > 255
UNION ALL
SELECT 'crm_customers' AS table_name, 'phone' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(phone) > 50
UNION ALL
SELECT 'crm_customers' AS table_name, 'address' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(address) > 255
UNION ALL
SELECT 'crm_customers' AS table_name, 'city' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(city) > 100
UNION ALL
SELECT 'crm_customers' AS table_name, 'state' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(state) > 50
UNION ALL
SELECT 'crm_customers' AS table_name, 'zip_code' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(zip_code) > 20
UNION ALL
SELECT 'crm_customers' AS table_name, 'country' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(country) > 50
UNION ALL
SELECT 'crm_customers' AS table_name, 'loyalty_tier' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(loyalty_tier) > 50
UNION ALL
SELECT 'crm_customers' AS table_name, 'segment' AS column_name, 'too_long' AS violation, count(*)::BIGINT AS violating_rows FROM crm_customers WHERE length(segment) > 50
UNION ALL
SELECT 'crm_customers', 'customer_id', 'null', count(*)::BIGINT FROM crm_customers WHERE customer_id IS NULL
UNION ALL
SELECT 'crm_customers', 'first_name', 'null', count(*)::BIGINT FROM crm_customers WHERE first_name IS NULL
UNION ALL
SELECT 'crm_customers', 'last_name', 'null', count(*)::BIGINT FROM crm_customers WHERE last_name IS NULL
UNION ALL
SELECT 'crm_customers', 'created_date', 'null', count(*)::BIGINT FROM crm_customers WHERE created_date IS NULL
UNION ALL
SELECT 'crm_customers', 'last_modified_date', 'null', count(*)::BIGINT FROM crm_customers WHERE last_modified_date IS NULL
UNION ALL
SELECT 'crm_customers', 'is_active', 'null', count(*)::BIGINT FROM crm_customers WHERE is_active IS NULL
UNION ALL
SELECT 'product_catalog', 'product_id', 'too_long', count(*)::BIGINT FROM product_catalog WHERE length(product_id) > 50
UNION ALL
SELECT 'product_catalog', 'product_name', 'too_long', count(*)::BIGINT FROM product_catalog WHERE length(product_name) > 255
UNION ALL
SELECT 'product_catalog', 'category', 'too_long', count(*)::BIGINT FROM product_catalog WHERE length(category) > 100
UNION ALL
SELECT 'product_catalog', 'sub_category', 'too_long', count(*)::BIGINT FROM product_catalog WHERE length(sub_category) > 100
UNION ALL
SELECT 'product_catalog', 'brand', 'too_long', count(*)::BIGINT FROM product_catalog WHERE length(brand) > 100
UNION ALL
SELECT 'product_catalog', 'color', 'too_long', count(*)::BIGINT FROM product_catalog WHERE length(color) > 50
UNION ALL
SELECT 'product_catalog', 'size', 'too_long', count(*)::BIGINT FROM product_catalog WHERE length(size) > 50
UNION ALL
SELECT 'product_catalog', 'product_id', 'null', count(*)::BIGINT FROM product_catalog WHERE product_id IS NULL
UNION ALL
SELECT 'product_catalog', 'product_name', 'null', count(*)::BIGINT FROM product_catalog WHERE product_name IS NULL
UNION ALL
SELECT 'product_catalog', 'category', 'null', count(*)::BIGINT FROM product_catalog WHERE category IS NULL
UNION ALL
SELECT 'product_catalog', 'unit_price', 'null', count(*)::BIGINT FROM product_catalog WHERE unit_price IS NULL
UNION ALL
SELECT 'product_catalog', 'is_active', 'null', count(*)::BIGINT FROM product_catalog WHERE is_active IS NULL
) WHERE violating_rows > 0
