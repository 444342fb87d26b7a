WITH versions AS (
    SELECT *,
           json_array(first_name, last_name, date_of_birth, gender, plan_type, plan_start_date, zip_code,
                      chronic_conditions) AS attributes,
           lead(effective_from) OVER in_time AS next_from, lead(attributes) OVER in_time AS next_attributes
    FROM stored_patients
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY effective_from, surrogate_key)
), issues AS (
    SELECT surrogate_key, patient_id, unnest([
        CASE WHEN effective_to < next_from THEN 'gap' END,
        CASE WHEN coalesce(effective_to, 'infinity') > next_from THEN 'overlap' END,
        CASE WHEN effective_to < effective_from THEN 'reversed' END,
        CASE WHEN is_current <> (effective_to IS NULL) THEN 'wrong_flag' END,
        CASE WHEN next_from IS NULL AND NOT is_current THEN 'last_not_current' END,
        CASE WHEN attributes = next_attributes THEN 'no_change' END
    ]) AS issue
    FROM versions
)
SELECT * FROM issues WHERE issue IS NOT NULL
