WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY job_name, batch_date ORDER BY started_at, run_id) AS attempt
    FROM audit_runs
)
SELECT job_name, batch_date, count(*) AS attempts,
       CASE WHEN bool_or(status = 'SUCCESS' AND attempt = 1) THEN 'first_try'
            WHEN bool_or(status = 'SUCCESS') THEN 'recovered' ELSE 'unresolved' END AS outcome,
       (epoch_us(first(finished_at ORDER BY attempt) FILTER (status = 'SUCCESS')) - epoch_us(min(started_at))) / 1e6
           AS seconds_to_success,
       coalesce(batch_date - lag(batch_date) OVER (PARTITION BY job_name ORDER BY batch_date) - 1, 0)::INT
           AS days_skipped_before
FROM attempts
GROUP BY job_name, batch_date
