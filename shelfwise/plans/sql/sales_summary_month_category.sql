SELECT strftime(transaction_date, '%Y-%m') AS month, category, count(*)::BIGINT AS transactions,
       sum(quantity)::BIGINT AS units,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18, 2)) AS net_revenue,
       CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(18, 2)) AS gross_profit,
       CASE WHEN coalesce(sum(revenue) FILTER (WHERE cost IS NOT NULL), 0) = 0 THEN NULL
            ELSE 100.0 * CAST(sum(gross_profit) FILTER (WHERE cost IS NOT NULL) AS DOUBLE)
                 / CAST(sum(revenue) FILTER (WHERE cost IS NOT NULL) AS DOUBLE) END AS margin_pct
FROM facts GROUP BY 1, 2
