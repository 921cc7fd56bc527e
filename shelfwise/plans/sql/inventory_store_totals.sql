SELECT snapshot_date, store_id, count(*)::BIGINT AS items, sum(quantity_on_hand)::BIGINT AS on_hand,
       sum(quantity_on_order)::BIGINT AS on_order, CAST(coalesce(sum(inventory_value), 0) AS DECIMAL(18, 2)) AS inventory_value,
       count(*) FILTER (WHERE reorder_point IS NOT NULL AND quantity_on_hand <= reorder_point)::BIGINT AS low_stock_items
FROM inventory_facts GROUP BY 1, 2
