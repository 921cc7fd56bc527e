WITH lines AS (
    SELECT *, CAST(CAST(transaction_date AS DATE) AS TIMESTAMP) + INTERVAL 26 HOUR AS cutoff
    FROM (SELECT DISTINCT * FROM pos_sales)
)
SELECT store_id, CAST(transaction_date AS DATE) AS sale_date, count(*)::BIGINT AS late_lines,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18, 2)) AS late_total_amount,
       max((epoch_us(recorded_at) - epoch_us(cutoff)) // 1000000)::BIGINT AS max_delay_seconds
FROM lines WHERE recorded_at > cutoff GROUP BY 1, 2
