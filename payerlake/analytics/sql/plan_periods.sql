SELECT patient_id, surrogate_key, plan_type, date_of_birth, effective_from AT TIME ZONE 'UTC' AS since,
       coalesce(effective_to AT TIME ZONE 'UTC', 'infinity') AS until
FROM stored_patients
