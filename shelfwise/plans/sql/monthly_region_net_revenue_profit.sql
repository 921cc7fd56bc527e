SELECT strftime(transaction_date, '%Y-%m') AS month, region, count(*)::BIGINT AS transactions,
       CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS net_revenue,
       CAST(sum(gross_profit) AS DECIMAL(18, 2)) AS gross_profit
FROM facts GROUP BY 1, 2
