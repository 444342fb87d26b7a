SELECT date_trunc('hour', finished_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, step_name,
       count(*) AS step_count, count(*) FILTER (status = 'FAILED') AS failed_count,
       coalesce(sum(rows_in), 0)::BIGINT AS rows_in, coalesce(sum(rows_rejected), 0)::BIGINT AS rows_rejected,
       max(duration_ms) AS max_duration_ms
FROM audit_steps
WHERE finished_at IS NOT NULL
GROUP BY ALL
