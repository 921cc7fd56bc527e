SELECT 'region' AS level, year(transaction_date)::INT AS year, region, count(*)::BIGINT AS transactions,
       CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS net_revenue FROM facts GROUP BY 2, 3
UNION ALL
SELECT 'year', year(transaction_date)::INT, NULL, count(*)::BIGINT, CAST(sum(net_revenue) AS DECIMAL(18, 2))
FROM facts GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(*)::BIGINT, CAST(sum(net_revenue) AS DECIMAL(18, 2)) FROM facts
