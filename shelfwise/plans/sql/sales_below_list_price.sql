SELECT strftime(f.transaction_date, '%Y-%m') AS month, f.category,
       count(c.unit_price)::BIGINT AS listed_sales, count(*) FILTER (WHERE c.unit_price IS NULL)::BIGINT AS unlisted_sales,
       CAST(coalesce(sum(f.quantity * c.unit_price), 0) AS DECIMAL(18, 2)) AS list_value,
       CAST(coalesce(sum(f.revenue) FILTER (WHERE c.unit_price IS NOT NULL), 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(coalesce(sum(f.net_revenue) FILTER (WHERE c.unit_price IS NOT NULL), 0) AS DECIMAL(18, 2)) AS net_revenue,
       CAST(coalesce(sum(f.quantity * c.unit_price), 0) - coalesce(sum(f.revenue) FILTER (WHERE c.unit_price IS NOT NULL), 0) AS DECIMAL(18, 2)) AS markdown
FROM facts AS f
ASOF LEFT JOIN (SELECT product_id, updated_at, any_value(unit_price) AS unit_price FROM product_catalog GROUP BY ALL) AS c
    ON f.product_id = c.product_id AND f.transaction_date >= c.updated_at
GROUP BY 1, 2
