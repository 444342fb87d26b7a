-- uses: daily_patients
WITH changes AS (
    SELECT * FROM daily_patients
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY patient_id ORDER BY batch_date)
)
SELECT * EXCLUDE (row_id, batch_date, attributes),
       lead(effective_from) OVER (PARTITION BY patient_id ORDER BY batch_date) AS effective_to,
       effective_to IS NULL AS is_current
FROM changes
