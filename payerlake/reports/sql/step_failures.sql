SELECT run_id, batch_date, audit_steps.* EXCLUDE (step_id, run_id, finished_at), finished_at
FROM audit_steps JOIN (SELECT run_id, batch_date FROM audit_runs) USING (run_id)
WHERE status = 'FAILED'
