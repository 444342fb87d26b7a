WITH steps AS (
    SELECT step_name, count(*) AS step_count, count(*) FILTER (status = 'FAILED') AS failed_count,
           list(duration_ms ORDER BY duration_ms) FILTER (timed) AS times,
           sum(coalesce(rows_out, 0)) FILTER (timed) AS produced
    FROM (SELECT *, status = 'SUCCESS' AND duration_ms IS NOT NULL AS timed FROM audit_steps)
    GROUP BY step_name
)
SELECT step_name, step_count, failed_count, times[ceil(len(times) * 50 / 100)::BIGINT] AS median_ms,
       times[ceil(len(times) * 95 / 100)::BIGINT] AS p95_ms, times[-1] AS max_ms,
       1000 * produced / nullif(list_sum(times), 0) AS rows_per_second
FROM steps
