SELECT store_id, product_id, quantity_on_hand, quantity_on_order, reorder_point, days_of_supply,
       reorder_point - quantity_on_hand AS shortfall
FROM inventory_facts
WHERE snapshot_date = (SELECT max(snapshot_date) FROM inventory_facts)
  AND reorder_point IS NOT NULL AND quantity_on_hand <= reorder_point
