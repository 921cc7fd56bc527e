SELECT transaction_id, store_id, product_id, customer_id, transaction_date, quantity, unit_price, discount,
       total_amount, TIMESTAMP '2024-04-01 02:00:00' AS extract_date, 'POS' AS source_system
FROM pos_sales
WHERE recorded_at <= TIMESTAMP '2024-04-01 02:00:00' AND transaction_date > TIMESTAMP '2024-03-01 00:00:00'
