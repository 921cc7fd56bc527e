, last_seen AS (
    SELECT customer_id, loyalty_tier FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extract_timestamp DESC, last_modified_date DESC,
            first_name DESC NULLS LAST, last_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
            address DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip_code DESC NULLS LAST,
            country DESC NULLS LAST, loyalty_tier DESC NULLS LAST, loyalty_points DESC NULLS LAST,
            segment DESC NULLS LAST, created_date DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
        FROM crm_customers
        WHERE is_active AND extract_timestamp IN (TIMESTAMP '2024-03-29 02:00:00', TIMESTAMP '2024-03-30 02:00:00',
                                                  TIMESTAMP '2024-03-31 02:00:00'))
    WHERE rn = 1
)
SELECT f.customer_id, count(*)::BIGINT AS transactions, sum(f.quantity)::BIGINT AS units,
       CAST(sum(f.net_revenue) AS DECIMAL(18, 2)) AS net_revenue, min(f.transaction_date) AS first_purchase,
       max(f.transaction_date) AS last_purchase, count(DISTINCT f.store_key)::BIGINT AS stores, l.loyalty_tier
FROM facts AS f JOIN last_seen AS l ON l.customer_id = f.customer_id
GROUP BY f.customer_id, l.loyalty_tier
