, load1 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
        FROM product_catalog WHERE updated_at < TIMESTAMP '2024-01-01 00:00:00')
    WHERE rn = 1
),
load2 AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
        FROM product_catalog WHERE updated_at >= TIMESTAMP '2024-01-01 00:00:00')
    WHERE rn = 1
),
product_keys AS (
    SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key,
           TIMESTAMP '2024-01-01 00:00:00' AS start_date
    FROM load1
    UNION ALL
    SELECT product_id, (SELECT count(*) FROM load1) + row_number() OVER (ORDER BY product_id),
           TIMESTAMP '2024-04-01 00:00:00'
    FROM load2 WHERE product_id NOT IN (SELECT product_id FROM load1)
),
product_rows AS (
    SELECT * FROM load2
    UNION ALL
    SELECT * FROM load1 WHERE product_id NOT IN (SELECT product_id FROM load2)
),
product_dim AS (
    SELECT k.product_key::BIGINT AS product_key, r.product_id, r.product_name, r.category, r.sub_category, r.brand,
           r.unit_price, c.unit_cost, r.color, r.size, r.weight, r.is_active, k.start_date,
           CAST(NULL AS TIMESTAMP) AS end_date, TRUE AS is_current
    FROM product_rows AS r JOIN product_keys AS k ON k.product_id = r.product_id
    LEFT JOIN cost AS c ON c.product_id = r.product_id
)
