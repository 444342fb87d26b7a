-- uses: gold_fact_claims
WITH yearly AS (
    SELECT diagnosis_code[:3] AS diagnosis_group, year(claim_date)::INT AS year,
           count(DISTINCT patient_id) AS patients, count(*) AS claim_count,
           coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved
    FROM gold_fact_claims GROUP BY ALL
), compared AS (
    SELECT now.*, prior.total_approved AS before,
           now.patients * (prior.total_approved::DOUBLE / prior.patients) AS with_new_patients,
           now.claim_count * (prior.total_approved::DOUBLE / prior.claim_count) AS with_new_claims
    FROM yearly now
    JOIN yearly prior ON prior.diagnosis_group IS NOT DISTINCT FROM now.diagnosis_group AND prior.year = now.year - 1
)
SELECT diagnosis_group, year, patients, claim_count, total_approved,
       (total_approved - before)::DECIMAL(22, 2) AS cost_change, with_new_patients - before AS patient_effect,
       with_new_claims - with_new_patients AS frequency_effect, total_approved - with_new_claims AS price_effect
FROM compared
