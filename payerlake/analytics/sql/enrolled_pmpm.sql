-- uses: gold_fact_claims, plan_periods
WITH spend AS (
    SELECT patient_id, date_trunc('month', claim_date)::DATE AS month, coalesce(sum(approved_amount), 0) AS approved
    FROM gold_fact_claims GROUP BY ALL
), enrolled AS (
    SELECT month, patient_id, plan_type
    FROM (SELECT DISTINCT month FROM spend) JOIN plan_periods ON since <= month AND month < until
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY month, patient_id)
)
SELECT month, plan_type, count(*) AS enrolled_members, count(approved) AS claiming_members,
       coalesce(sum(approved), 0)::DECIMAL(22, 2) AS total_approved, total_approved / enrolled_members AS pmpm
FROM enrolled LEFT JOIN spend USING (month, patient_id)
GROUP BY month, plan_type
