SELECT package_name, count(*)::BIGINT AS runs, count(*) FILTER (WHERE status = 'Success')::BIGINT AS succeeded,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed,
       count(*) FILTER (WHERE status = 'Running')::BIGINT AS running,
       CAST(count(*) FILTER (WHERE status = 'Failed') AS DOUBLE) / count(*) AS failure_rate,
       avg(duration_seconds) FILTER (WHERE status = 'Success') AS avg_duration_seconds,
       coalesce(sum(rows_processed) FILTER (WHERE status = 'Success'), 0)::BIGINT AS total_rows
FROM history GROUP BY package_name
