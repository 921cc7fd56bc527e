WITH quotes AS (
    SELECT d.as_at, p.*, row_number() OVER (PARTITION BY d.as_at, product_id
                                         ORDER BY effective_date DESC, unit_cost, supplier_id) AS rn
    FROM supplier_prices AS p JOIN (VALUES (DATE '2024-01-01'), (DATE '2024-03-31')) AS d(as_at) ON p.effective_date <= d.as_at
    WHERE regexp_full_match(file_name, 'pricing_.*\.csv') AND unit_cost IS NOT NULL
)
SELECT o.product_id, o.supplier_id AS old_supplier_id, n.supplier_id AS new_supplier_id, o.unit_cost AS old_cost,
       n.unit_cost AS new_cost, CAST(n.unit_cost - o.unit_cost AS DECIMAL(18, 2)) AS rise,
       CASE WHEN o.unit_cost <> 0 THEN 100 * CAST(n.unit_cost - o.unit_cost AS DOUBLE) / abs(CAST(o.unit_cost AS DOUBLE)) END AS rise_pct
FROM quotes AS o JOIN quotes AS n ON n.product_id = o.product_id AND o.rn = 1 AND n.rn = 1
WHERE o.as_at = DATE '2024-01-01' AND n.as_at = DATE '2024-03-31' AND n.unit_cost > o.unit_cost
  AND 10 * (n.unit_cost - o.unit_cost) > abs(o.unit_cost)
