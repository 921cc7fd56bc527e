SELECT reject_reason, CAST(transaction_date AS DATE) AS sale_date, count(*)::BIGINT AS rejected_rows,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(18, 2)) AS gross_amount
FROM labelled WHERE reject_reason IS NOT NULL GROUP BY 1, 2
