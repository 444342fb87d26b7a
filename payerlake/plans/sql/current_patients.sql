SELECT * FROM stored_patients
WHERE is_current
QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY patient_id)
