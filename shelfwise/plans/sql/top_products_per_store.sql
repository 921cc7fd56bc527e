SELECT store_id, rank, product_id, net_revenue, units FROM (
    SELECT store_id, product_id, CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS net_revenue,
           sum(quantity)::BIGINT AS units,
           CAST(row_number() OVER (PARTITION BY store_id ORDER BY sum(net_revenue) DESC, product_id) AS INT) AS rank
    FROM facts GROUP BY store_id, product_id)
WHERE rank <= 10
