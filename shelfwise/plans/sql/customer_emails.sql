SELECT customer_id, extract_timestamp, email, email_clean,
       (email_clean IS NULL OR regexp_full_match(email_clean, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}')) AS email_valid
FROM (SELECT *, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email_clean FROM crm_customers)
