-- uses: gold_fact_encounters
SELECT facility_id, count(DISTINCT encounter_id) AS encounters,
       count(*) FILTER (claim_id IS NULL) AS unbilled_encounters,
       count(claim_id) AS claim_count, coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved,
       coalesce(sum(approved_amount) FILTER (is_readmission), 0)::DECIMAL(22, 2) AS readmission_approved,
       total_approved / encounters AS approved_per_encounter
FROM gold_fact_encounters LEFT JOIN stored_claims USING (encounter_id, patient_id)
GROUP BY facility_id
