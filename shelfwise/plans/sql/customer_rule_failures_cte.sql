-- Customer rows with the names of the quality rules each fails, in rule order.
WITH checked AS (
    SELECT *, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email_clean,
           CASE WHEN length(d0) = 11 AND d0 LIKE '1%' THEN substr(d0, 2) ELSE d0 END AS digits
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d0 FROM crm_customers)
),
marked AS (
    SELECT customer_id, extract_timestamp,
           list_filter([
               CASE WHEN NOT (email_clean IS NULL OR regexp_full_match(email_clean, '[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}'))
                    THEN 'email_format' END,
               CASE WHEN NOT (phone IS NULL OR length(digits) IN (7, 10)) THEN 'phone_format' END,
               CASE WHEN last_modified_date < created_date THEN 'modified_before_created' END,
               CASE WHEN length(first_name || ' ' || last_name) > 200 THEN 'full_name_length' END,
               CASE WHEN first_name IS NULL OR last_name IS NULL OR regexp_full_match(first_name, '\s*')
                         OR regexp_full_match(last_name, '\s*') THEN 'name_required' END
           ], lambda x: x IS NOT NULL) AS failed_rules
    FROM checked
)
