SELECT CAST(f.transaction_date AS DATE) AS sale_date, f.store_id, count(*)::BIGINT AS transactions,
       sum(quantity)::BIGINT AS units,
       CAST(coalesce(sum(revenue), 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(coalesce(sum(discount_amount), 0) AS DECIMAL(18, 2)) AS discount_amount,
       CAST(coalesce(sum(net_revenue), 0) AS DECIMAL(18, 2)) AS net_revenue,
       CAST(coalesce(sum(cost), 0) AS DECIMAL(18, 2)) AS cost,
       CAST(coalesce(sum(gross_profit), 0) AS DECIMAL(18, 2)) AS gross_profit,
       count(DISTINCT CASE WHEN known_customer THEN customer_id END)::BIGINT AS customers
FROM facts AS f GROUP BY 1, 2
