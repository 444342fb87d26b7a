-- uses: checked_patients
SELECT * EXCLUDE (errors, is_valid), (batch_date + INTERVAL 2 HOUR) AT TIME ZONE 'UTC' AS effective_from,
       json_array(first_name, last_name, date_of_birth, gender, plan_type, plan_start_date, zip_code,
                  chronic_conditions) AS attributes
FROM checked_patients
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY patient_id, batch_date ORDER BY row_id DESC) = 1
