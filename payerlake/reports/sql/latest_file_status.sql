SELECT source_file, entity, status, rows_inserted, error_message, started_at
FROM audit_files
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY started_at DESC NULLS FIRST, log_id DESC) = 1
