-- uses: gold_fact_claims, plan_periods
WITH attributed AS (
    SELECT c.*, surrogate_key, plan_type
    FROM gold_fact_claims c
    LEFT JOIN plan_periods p ON p.patient_id = c.patient_id AND since <= claim_date AND claim_date < until
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY surrogate_key DESC) = 1
)
SELECT date_trunc('month', claim_date)::DATE AS month, surrogate_key IS NOT NULL AS has_version, plan_type,
       count(*) AS claim_count, count(DISTINCT patient_id) AS members,
       coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved
FROM attributed
GROUP BY ALL
