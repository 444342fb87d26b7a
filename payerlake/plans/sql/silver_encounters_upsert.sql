-- uses: checked_encounters
WITH latest AS (
    SELECT * EXCLUDE (row_id, batch_date, errors, is_valid),
           (batch_date + INTERVAL 2 HOUR) AT TIME ZONE 'UTC' AS updated_at
    FROM checked_encounters
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY batch_date DESC, row_id DESC) = 1
)
SELECT * EXCLUDE (updated_at), (discharge_date - admit_date)::INT AS length_of_stay_days, updated_at
FROM (SELECT * FROM latest UNION ALL SELECT * FROM stored_encounters ANTI JOIN latest USING (encounter_id))
