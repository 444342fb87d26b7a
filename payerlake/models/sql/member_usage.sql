-- uses: gold_fact_claims, gold_fact_encounters
WITH billed AS (
    SELECT patient_id, sum(approved_amount) AS approved, count(*) AS claims FROM gold_fact_claims GROUP BY ALL
), seen AS (
    SELECT patient_id, count(*) AS visits, count(*) FILTER (is_readmission) AS flagged
    FROM gold_fact_encounters GROUP BY ALL
)
SELECT DISTINCT patient_id, coalesce(approved, 0)::DECIMAL(22, 2) AS total_approved,
       coalesce(claims, 0) AS claim_count, coalesce(visits, 0) AS encounter_count, coalesce(flagged, 0) AS readmissions
FROM stored_patients LEFT JOIN billed USING (patient_id) LEFT JOIN seen USING (patient_id)
WHERE is_current
