SELECT row_number() OVER (ORDER BY store_id)::BIGINT AS store_key, store_id, store_name, address, city, state,
       zip_code, country, region, store_format, open_date, close_date, is_active, square_footage, manager_name
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC) AS rn FROM store_master)
WHERE rn = 1
