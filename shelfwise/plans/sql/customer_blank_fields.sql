SELECT CASE WHEN regexp_full_match(customer_id, '\s*') THEN NULL ELSE customer_id END AS customer_id,
       CASE WHEN regexp_full_match(first_name, '\s*') THEN NULL ELSE first_name END AS first_name,
       CASE WHEN regexp_full_match(last_name, '\s*') THEN NULL ELSE last_name END AS last_name,
       CASE WHEN regexp_full_match(email, '\s*') THEN NULL ELSE email END AS email,
       CASE WHEN regexp_full_match(phone, '\s*') THEN NULL ELSE phone END AS phone,
       CASE WHEN regexp_full_match(address, '\s*') THEN NULL ELSE address END AS address,
       CASE WHEN regexp_full_match(city, '\s*') THEN NULL ELSE city END AS city,
       CASE WHEN regexp_full_match(state, '\s*') THEN NULL ELSE state END AS state,
       CASE WHEN regexp_full_match(zip_code, '\s*') THEN NULL ELSE zip_code END AS zip_code,
       CASE WHEN regexp_full_match(country, '\s*') THEN NULL ELSE country END AS country,
       CASE WHEN regexp_full_match(loyalty_tier, '\s*') THEN NULL ELSE loyalty_tier END AS loyalty_tier,
       coalesce(loyalty_points, 0) AS loyalty_points,
       CASE WHEN regexp_full_match(segment, '\s*') THEN NULL ELSE segment END AS segment,
       created_date,
       last_modified_date,
       is_active,
       extract_timestamp
FROM crm_customers
