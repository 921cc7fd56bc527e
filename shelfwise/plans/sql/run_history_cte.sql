WITH e AS (SELECT DISTINCT ON (event_id) * FROM run_events ORDER BY event_id),
closing AS (
    SELECT execution_id, event_time AS end_time, rows_processed FROM (
        SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM e WHERE event_type IN ('end', 'fail'))
    WHERE rn = 1
),
last_fail AS (
    SELECT execution_id, message AS error_message FROM (
        SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY event_time DESC, event_id DESC) AS rn
        FROM e WHERE event_type = 'fail')
    WHERE rn = 1
),
first_start AS (
    SELECT execution_id, server_name, user_name FROM (
        SELECT *, row_number() OVER (PARTITION BY execution_id ORDER BY event_time, event_id) AS rn
        FROM e WHERE event_type = 'start')
    WHERE rn = 1
),
runs AS (
    SELECT execution_id, max(package_name) AS package_name,
           min(event_time) FILTER (WHERE event_type = 'start') AS start_time,
           bool_or(event_type = 'fail') AS any_fail, bool_or(event_type = 'end') AS any_end
    FROM e GROUP BY execution_id
),
history AS (
    SELECT r.execution_id, r.package_name, r.start_time, c.end_time,
           CASE WHEN r.any_fail THEN 'Failed' WHEN r.any_end THEN 'Success' ELSE 'Running' END AS status,
           CASE WHEN NOT r.any_fail AND r.any_end THEN c.rows_processed END AS rows_processed,
           f.error_message,
           CAST(floor((epoch_us(c.end_time) - epoch_us(r.start_time)) / 1000000.0) AS BIGINT) AS duration_seconds,
           s.server_name, s.user_name
    FROM runs AS r
    LEFT JOIN closing AS c ON c.execution_id = r.execution_id
    LEFT JOIN last_fail AS f ON f.execution_id = r.execution_id
    LEFT JOIN first_start AS s ON s.execution_id = r.execution_id
)
