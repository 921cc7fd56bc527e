, days AS (
    SELECT CAST(d AS DATE) AS day,
           EXISTS (SELECT 1 FROM holiday_calendar AS h WHERE h.holiday_date = CAST(d AS DATE)) AS is_holiday
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) AS t(d)
),
counts AS (SELECT count(*) FILTER (WHERE is_holiday) AS h, count(*) FILTER (WHERE NOT is_holiday) AS o FROM days),
per_store AS (
    SELECT f.store_id, sum(net_revenue) FILTER (WHERE d.is_holiday) AS h_net,
           sum(net_revenue) FILTER (WHERE NOT d.is_holiday) AS o_net
    FROM facts AS f JOIN days AS d ON d.day = CAST(f.transaction_date AS DATE) GROUP BY 1
),
avgs AS (
    SELECT s.store_id, c.h::INT AS holiday_days,
           CASE WHEN c.h = 0 THEN NULL ELSE CAST(coalesce(p.h_net, 0) AS DOUBLE) / c.h END AS holiday_avg_net,
           CASE WHEN c.o = 0 THEN NULL ELSE CAST(coalesce(p.o_net, 0) AS DOUBLE) / c.o END AS other_avg_net
    FROM dim_store AS s CROSS JOIN counts AS c LEFT JOIN per_store AS p ON p.store_id = s.store_id
)
SELECT *, CASE WHEN other_avg_net = 0 THEN NULL ELSE holiday_avg_net / other_avg_net END AS uplift_ratio FROM avgs
