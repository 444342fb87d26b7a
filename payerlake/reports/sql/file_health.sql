SELECT source_file, entity, status, file_size_bytes,
       round(100 * file_size_bytes // 1048576 * 0.01, 1)::DECIMAL(20, 1) AS file_size_mb,
       rows_read, rows_inserted, chunks_processed, error_message, started_at, finished_at, batch_date, job_name
FROM audit_files JOIN (SELECT run_id, batch_date, job_name FROM audit_runs) USING (run_id)
