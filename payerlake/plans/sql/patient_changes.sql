-- uses: daily_patients, current_patients
WITH compared AS (
    SELECT patient_id, batch_date, s.surrogate_key, concat_ws(',',
        if(d.first_name IS DISTINCT FROM s.first_name, 'first_name', NULL),
        if(d.last_name IS DISTINCT FROM s.last_name, 'last_name', NULL),
        if(d.date_of_birth IS DISTINCT FROM s.date_of_birth, 'date_of_birth', NULL),
        if(d.gender IS DISTINCT FROM s.gender, 'gender', NULL),
        if(d.plan_type IS DISTINCT FROM s.plan_type, 'plan_type', NULL),
        if(d.plan_start_date IS DISTINCT FROM s.plan_start_date, 'plan_start_date', NULL),
        if(d.zip_code IS DISTINCT FROM s.zip_code, 'zip_code', NULL),
        if(d.chronic_conditions IS DISTINCT FROM s.chronic_conditions, 'chronic_conditions', NULL)) AS differing
    FROM daily_patients d LEFT JOIN current_patients s USING (patient_id)
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY patient_id)
)
SELECT patient_id, batch_date,
       CASE WHEN surrogate_key IS NULL THEN 'new' WHEN differing = '' THEN 'unchanged'
            ELSE 'changed' END AS change_type,
       if(change_type = 'changed', differing, NULL) AS changed_fields
FROM compared
