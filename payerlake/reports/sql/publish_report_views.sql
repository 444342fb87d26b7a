-- uses: monthly_cost_trend, chronic_condition_cost, readmission_rate_by_facility, patient_cost_ranking
-- uses: enrollment_mix, denial_analysis, run_health, file_health, latest_file_status, step_failures
-- uses: quarantine_summary
SELECT 'monthly_cost_trend' AS view_name, 'gold' AS layer, count(*) AS row_count, 6 AS column_count
FROM monthly_cost_trend
UNION ALL SELECT 'chronic_condition_cost', 'gold', count(*), 5 FROM chronic_condition_cost
UNION ALL SELECT 'readmission_rate_by_facility', 'gold', count(*), 5 FROM readmission_rate_by_facility
UNION ALL SELECT 'patient_cost_ranking', 'gold', count(*), 8 FROM patient_cost_ranking
UNION ALL SELECT 'enrollment_mix', 'gold', count(*), 5 FROM enrollment_mix
UNION ALL SELECT 'denial_analysis', 'gold', count(*), 6 FROM denial_analysis
UNION ALL SELECT 'run_health', 'audit', count(*), 8 FROM run_health
UNION ALL SELECT 'file_health', 'audit', count(*), 13 FROM file_health
UNION ALL SELECT 'latest_file_status', 'audit', count(*), 6 FROM latest_file_status
UNION ALL SELECT 'step_failures', 'audit', count(*), 10 FROM step_failures
UNION ALL SELECT 'quarantine_summary', 'audit', count(*), 4 FROM quarantine_summary
