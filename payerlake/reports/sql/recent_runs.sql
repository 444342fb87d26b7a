SELECT * FROM audit_runs ORDER BY started_at DESC, run_id LIMIT 5
