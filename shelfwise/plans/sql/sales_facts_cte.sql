-- Sales facts of the quarter-end load, without surrogate keys: one row per
-- transaction (its latest landed row), labelled with its reject reason.
WITH dim_store AS (
    SELECT row_number() OVER (ORDER BY store_id) AS store_key, *
    FROM (SELECT * EXCLUDE (rn) FROM (
            SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC) AS rn FROM store_master)
          WHERE rn = 1)
),
cost AS (
    SELECT product_id, unit_cost FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id
                                     ORDER BY effective_date DESC, unit_cost ASC, supplier_id ASC) AS rn
        FROM supplier_prices
        WHERE regexp_full_match(file_name, 'pricing_.*\.csv') AND unit_cost IS NOT NULL
          AND effective_date <= DATE '2024-03-31')
    WHERE rn = 1
),
dim_product AS (
    SELECT p.product_id, p.category, c.unit_cost
    FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
                         FROM product_catalog) WHERE rn = 1) AS p
    LEFT JOIN cost AS c ON c.product_id = p.product_id
),
known_customers AS (
    SELECT DISTINCT customer_id FROM crm_customers
    WHERE is_active AND extract_timestamp IN (TIMESTAMP '2024-03-29 02:00:00', TIMESTAMP '2024-03-30 02:00:00',
                                              TIMESTAMP '2024-03-31 02:00:00')
),
sales AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY recorded_at DESC) AS rn FROM pos_sales)
    WHERE rn = 1
),
labelled AS (
    SELECT s.*, st.store_key, st.region, p.product_id AS dim_product_id, p.category, p.unit_cost,
           k.customer_id IS NOT NULL AS known_customer,
           CASE WHEN s.quantity <= 0 OR s.unit_price <= 0 THEN 'non_positive'
                WHEN st.store_id IS NULL THEN 'unknown_store'
                WHEN p.product_id IS NULL THEN 'unknown_product'
                WHEN CAST(s.transaction_date AS DATE) NOT BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
                    THEN 'unknown_date' END AS reject_reason
    FROM sales AS s
    LEFT JOIN dim_store AS st ON st.store_id = s.store_id
    LEFT JOIN dim_product AS p ON p.product_id = s.product_id
    LEFT JOIN known_customers AS k ON k.customer_id = s.customer_id
),
facts AS (
    SELECT *, CAST(quantity * unit_price AS DECIMAL(18, 2)) AS revenue,
           CAST(round(CAST(quantity * unit_price AS DECIMAL(18, 2)) * discount * 0.01, 2) AS DECIMAL(18, 2))
               AS discount_amount,
           CAST(unit_cost * quantity AS DECIMAL(18, 2)) AS cost,
           CAST(CAST(quantity * unit_price AS DECIMAL(18, 2)) - CAST(unit_cost * quantity AS DECIMAL(18, 2))
                AS DECIMAL(18, 2)) AS gross_profit,
           total_amount AS net_revenue
    FROM labelled WHERE reject_reason IS NULL
)
