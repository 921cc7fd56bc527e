SELECT customer_id, first_name, last_name, email, phone, address, city, state, zip_code, country, loyalty_tier,
       loyalty_points, segment, created_date, last_modified_date, is_active, first_name || ' ' || last_name AS full_name,
       TIMESTAMP '2024-03-31 02:00:00' AS extract_timestamp
FROM crm_customers WHERE extract_timestamp = TIMESTAMP '2024-03-31 02:00:00' AND is_active
