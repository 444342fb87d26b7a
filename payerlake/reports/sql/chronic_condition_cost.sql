-- uses: gold_fact_claims
-- Quotients are cut after one spare digit in whole numbers and then rounded, because / would go through a double.
SELECT diagnosis_code[:3] AS diagnosis_group, count(DISTINCT patient_id) AS patients_affected,
       count(claim_id) AS claim_count, sum(approved_amount)::DECIMAL(22, 2) AS total_approved,
       round((total_approved * 1000)::BIGINT // nullif(count(approved_amount), 0) * 0.001, 2)::DECIMAL(12, 2)
           AS avg_claim_value
FROM gold_fact_claims
GROUP BY diagnosis_group
