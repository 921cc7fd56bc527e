SELECT product_id, supplier_id, unit_cost, effective_date FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id
                                 ORDER BY effective_date DESC, unit_cost ASC, supplier_id ASC) AS rn
    FROM supplier_prices
    WHERE regexp_full_match(file_name, 'pricing_.*\.csv') AND unit_cost IS NOT NULL
      AND effective_date <= DATE '2024-03-31')
WHERE rn = 1
