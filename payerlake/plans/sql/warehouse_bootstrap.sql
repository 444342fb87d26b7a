SELECT 'silver' AS layer, 'patients' AS table_name, count(*) AS row_count FROM stored_patients
UNION ALL SELECT 'silver', 'claims', count(*) FROM stored_claims
UNION ALL SELECT 'silver', 'encounters', count(*) FROM stored_encounters
UNION ALL SELECT 'audit', 'runs', count(*) FROM audit_runs
UNION ALL SELECT 'audit', 'run_steps', count(*) FROM audit_steps
UNION ALL SELECT 'audit', 'file_ingestion_log', count(*) FROM audit_files
UNION ALL SELECT 'audit', 'quarantine', count(*) FROM audit_quarantine
UNION ALL SELECT 'bronze', unnest(['patients_raw', 'claims_raw', 'encounters_raw']), 0
UNION ALL SELECT 'gold', unnest(['dim_patient', 'dim_date', 'fact_claims', 'fact_encounters']), 0
