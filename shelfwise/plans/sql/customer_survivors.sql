SELECT customer_id, first_name, last_name, email, phone, address, city, state, zip_code, country, loyalty_tier, loyalty_points, segment, created_date, last_modified_date, is_active, extract_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_timestamp, customer_id
                                 ORDER BY last_modified_date DESC, first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST, country DESC NULLS LAST, loyalty_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST, segment DESC NULLS LAST, created_date DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
    FROM crm_customers)
WHERE rn = 1
