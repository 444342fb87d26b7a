-- uses: checked_patients, checked_claims, checked_encounters
SELECT 'patients' AS entity, row_id, batch_date, patient_id AS key, NULL AS fact_date, errors, is_valid
FROM checked_patients
UNION ALL
SELECT 'claims', row_id, batch_date, claim_id, claim_date, errors, is_valid FROM checked_claims
UNION ALL
SELECT 'encounters', row_id, batch_date, encounter_id, admit_date, errors, is_valid FROM checked_encounters
