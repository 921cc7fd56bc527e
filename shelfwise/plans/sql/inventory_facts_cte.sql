, inv AS (
    SELECT store_id, product_id, TRY_CAST(quantity_on_hand AS INTEGER) AS quantity_on_hand,
           TRY_CAST(quantity_on_order AS INTEGER) AS quantity_on_order,
           TRY_CAST(reorder_point AS INTEGER) AS reorder_point, snapshot_date, extract_date
    FROM inventory_snapshots
    WHERE (quantity_on_hand IS NULL OR TRY_CAST(quantity_on_hand AS INTEGER) IS NOT NULL)
      AND (quantity_on_order IS NULL OR TRY_CAST(quantity_on_order AS INTEGER) IS NOT NULL)
      AND (reorder_point IS NULL OR TRY_CAST(reorder_point AS INTEGER) IS NOT NULL)
),
latest_inv AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY snapshot_date, store_id, product_id ORDER BY extract_date DESC) AS rn
        FROM inv)
    WHERE rn = 1
),
trailing_units AS (
    SELECT i.snapshot_date, i.store_id, i.product_id, sum(f.quantity) AS units
    FROM latest_inv AS i JOIN facts AS f
      ON f.store_id = i.store_id AND f.product_id = i.product_id
     AND CAST(f.transaction_date AS DATE) BETWEEN i.snapshot_date - INTERVAL 29 DAY AND i.snapshot_date
    GROUP BY 1, 2, 3
),
inventory_facts AS (
    SELECT CAST(strftime(i.snapshot_date, '%Y%m%d') AS INTEGER) AS date_key, st.store_key::BIGINT AS store_key,
           p.product_key, i.store_id, i.product_id, i.snapshot_date, i.quantity_on_hand, i.quantity_on_order,
           i.reorder_point, CAST(i.quantity_on_hand * p.unit_cost AS DECIMAL(18, 2)) AS inventory_value,
           CASE WHEN coalesce(u.units, 0) = 0 THEN NULL
                ELSE CAST(floor(i.quantity_on_hand * 30 / u.units) AS INTEGER) END AS days_of_supply,
           TIMESTAMP '2024-04-01 03:00:00' AS load_date
    FROM latest_inv AS i
    JOIN dim_store AS st ON st.store_id = i.store_id
    JOIN product_dim AS p ON p.product_id = i.product_id
    LEFT JOIN trailing_units AS u
      ON u.snapshot_date = i.snapshot_date AND u.store_id = i.store_id AND u.product_id = i.product_id
    WHERE i.snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
)
