WITH nights AS (
    SELECT n AS night
    FROM generate_series(TIMESTAMP '2024-01-02 02:00:00', TIMESTAMP '2024-04-16 02:00:00', INTERVAL 1 DAY) AS t(n)
),
landed AS (
    SELECT p.*, (SELECT min(night) FROM nights WHERE night >= p.recorded_at) AS night FROM pos_sales AS p
),
per_night AS (SELECT night, max(transaction_date) AS mx FROM landed WHERE night IS NOT NULL GROUP BY night),
marks AS (
    SELECT nights.night,
           coalesce(max(mx) OVER (ORDER BY nights.night ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    TIMESTAMP '1900-01-01 00:00:00') AS mark_before
    FROM nights LEFT JOIN per_night ON per_night.night = nights.night
)
