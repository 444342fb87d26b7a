SELECT encounter_id, patient_id, lag(encounter_id) OVER in_time AS previous_encounter_id,
       (admit_date - lag(discharge_date) OVER in_time)::INT AS days_since_discharge,
       coalesce(days_since_discharge BETWEEN 0 AND 30, false) AS is_readmission_30d,
       is_readmission_30d = coalesce(is_readmission, false) AS agrees_with_flag
FROM stored_encounters
WINDOW in_time AS (PARTITION BY patient_id ORDER BY admit_date, encounter_id)
