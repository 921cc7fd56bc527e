SELECT transaction_id, store_id, product_id, customer_id, transaction_date, quantity, unit_price, discount,
       total_amount, landed.night AS extract_date
FROM landed JOIN marks ON marks.night = landed.night
WHERE transaction_date > mark_before
