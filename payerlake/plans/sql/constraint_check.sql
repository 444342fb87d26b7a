WITH claims AS (
    SELECT c.*, e.patient_id AS encounter_patient_id
    FROM stored_claims c LEFT JOIN stored_encounters e USING (encounter_id)
), enrolled AS (
    SELECT patient_id FROM stored_patients WHERE is_current
)
SELECT 'one_current_version' AS check_name, patient_id AS offending_id, count(*) AS row_count
FROM enrolled GROUP BY patient_id HAVING count(*) > 1
UNION ALL
SELECT 'claim_once_per_batch', claim_id, count(*)
FROM (SELECT claim_id FROM claim_feed QUALIFY count(claim_id) OVER (PARTITION BY claim_id, batch_date) > 1)
GROUP BY claim_id
UNION ALL
SELECT 'amounts_not_null', claim_id, 1 FROM claims WHERE claim_amount IS NULL OR approved_amount IS NULL
UNION ALL
SELECT 'claim_in_calendar', claim_id, 1 FROM claims WHERE year(claim_date) NOT BETWEEN 2022 AND 2027
UNION ALL
SELECT 'claim_has_patient', claim_id, 1 FROM claims ANTI JOIN enrolled USING (patient_id)
UNION ALL
SELECT 'claim_has_encounter', claim_id, 1 FROM claims WHERE encounter_id IS NOT NULL AND encounter_patient_id IS NULL
UNION ALL
SELECT 'claim_matches_encounter', claim_id, 1 FROM claims WHERE encounter_patient_id <> patient_id
UNION ALL
SELECT 'encounter_in_calendar', encounter_id, 1 FROM stored_encounters WHERE year(admit_date) NOT BETWEEN 2022 AND 2027
UNION ALL
SELECT 'encounter_has_patient', encounter_id, 1 FROM stored_encounters ANTI JOIN enrolled USING (patient_id)
