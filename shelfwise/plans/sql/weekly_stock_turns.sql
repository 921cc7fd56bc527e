, stock AS (
    SELECT i.*, p.category, s.units, s.sold_cost
    FROM inventory_facts AS i JOIN product_dim AS p ON p.product_id = i.product_id
    LEFT JOIN (
        SELECT i.snapshot_date, i.store_id, i.product_id, sum(f.quantity) AS units, sum(f.cost) AS sold_cost
        FROM inventory_facts AS i JOIN facts AS f ON f.store_id = i.store_id AND f.product_id = i.product_id
         AND CAST(f.transaction_date AS DATE) BETWEEN i.snapshot_date - INTERVAL 6 DAY AND i.snapshot_date
        GROUP BY 1, 2, 3) AS s
      ON s.snapshot_date = i.snapshot_date AND s.store_id = i.store_id AND s.product_id = i.product_id
),
sums AS (
    SELECT snapshot_date, store_id, category, coalesce(sum(quantity_on_hand), 0)::BIGINT AS on_hand,
           CAST(coalesce(sum(inventory_value), 0) AS DECIMAL(18, 2)) AS stock_value, coalesce(sum(units), 0)::BIGINT AS units_sold,
           CAST(coalesce(sum(sold_cost), 0) AS DECIMAL(18, 2)) AS cost_of_sales
    FROM stock GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN stock_value > 0 THEN cost_of_sales::DOUBLE / stock_value::DOUBLE END AS stock_turns,
       CASE WHEN units_sold <> 0 THEN on_hand::DOUBLE / units_sold::DOUBLE END AS weeks_of_cover
FROM sums
