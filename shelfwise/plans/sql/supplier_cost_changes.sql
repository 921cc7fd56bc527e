WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY supplier_id, product_id, effective_date
                                     ORDER BY extract_date DESC, unit_cost ASC) AS rn
        FROM supplier_prices
        WHERE regexp_full_match(file_name, 'pricing_.*\.csv') AND unit_cost IS NOT NULL)
    WHERE rn = 1
),
prev AS (
    SELECT supplier_id, product_id, effective_date, unit_cost,
           lag(effective_date) OVER w AS prev_effective_date, lag(unit_cost) OVER w AS prev_unit_cost
    FROM kept WINDOW w AS (PARTITION BY supplier_id, product_id ORDER BY effective_date)
)
SELECT supplier_id, product_id, effective_date, prev_effective_date, prev_unit_cost, unit_cost,
       CASE WHEN prev_unit_cost = 0 THEN NULL
            ELSE 100.0 * CAST(unit_cost - prev_unit_cost AS DOUBLE) / CAST(prev_unit_cost AS DOUBLE) END AS change_pct
FROM prev WHERE prev_effective_date IS NOT NULL
