SELECT customer_id, first_name, last_name, email, phone, last_modified_date FROM crm_customers
WHERE extract_timestamp = TIMESTAMP '2024-03-31 02:00:00' AND last_modified_date > TIMESTAMP '2024-03-01 00:00:00'
ORDER BY last_modified_date, customer_id NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
         email NULLS FIRST, phone NULLS FIRST
