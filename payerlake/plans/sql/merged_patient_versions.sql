-- uses: daily_patients, current_patients
WITH changes AS (
    SELECT d.* FROM daily_patients d LEFT JOIN current_patients s USING (patient_id)
    QUALIFY d.attributes IS DISTINCT FROM coalesce(
        lag(d.attributes) OVER (PARTITION BY patient_id ORDER BY batch_date),
        if(s.is_current, json_array(s.first_name, s.last_name, s.date_of_birth, s.gender, s.plan_type,
                                    s.plan_start_date, s.zip_code, s.chronic_conditions), NULL))
), closings AS (
    SELECT patient_id, true AS is_current, min(effective_from) AS closed_at FROM changes GROUP BY patient_id
)
SELECT s.* EXCLUDE (surrogate_key, effective_to, is_current), coalesce(closed_at, effective_to) AS effective_to,
       is_current AND closed_at IS NULL AS is_current
FROM stored_patients s LEFT JOIN closings USING (patient_id, is_current)
UNION ALL BY NAME
SELECT * EXCLUDE (row_id, batch_date, attributes),
       lead(effective_from) OVER (PARTITION BY patient_id ORDER BY batch_date) AS effective_to,
       effective_to IS NULL AS is_current
FROM changes
