SELECT store_id, product_id, TRY_CAST(quantity_on_hand AS INTEGER) AS quantity_on_hand,
       TRY_CAST(quantity_on_order AS INTEGER) AS quantity_on_order, last_restock_date,
       TRY_CAST(reorder_point AS INTEGER) AS reorder_point, snapshot_date, extract_date
FROM inventory_snapshots
WHERE snapshot_date = DATE '2024-03-31'
  AND (quantity_on_hand IS NULL OR TRY_CAST(quantity_on_hand AS INTEGER) IS NOT NULL)
  AND (quantity_on_order IS NULL OR TRY_CAST(quantity_on_order AS INTEGER) IS NOT NULL)
  AND (reorder_point IS NULL OR TRY_CAST(reorder_point AS INTEGER) IS NOT NULL)
