WITH p AS (
    SELECT *, CASE WHEN length(d0) = 11 AND d0 LIKE '1%' THEN substr(d0, 2) ELSE d0 END AS d
    FROM (SELECT *, regexp_replace(phone, '[^0-9]', '', 'g') AS d0 FROM crm_customers)
)
SELECT customer_id, extract_timestamp, phone,
       CASE WHEN length(d) = 10 THEN substr(d, 1, 3) || '-' || substr(d, 4, 3) || '-' || substr(d, 7, 4)
            WHEN length(d) = 7 THEN substr(d, 1, 3) || '-' || substr(d, 4, 4)
            ELSE phone END AS phone_std,
       (phone IS NULL OR length(d) IN (7, 10)) AS phone_ok
FROM p
