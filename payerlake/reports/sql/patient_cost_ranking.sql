-- uses: gold_fact_claims, member_attributes
WITH spend AS (
    SELECT patient_id, sum(approved_amount)::DECIMAL(22, 2) AS total_approved, (100 * total_approved)::BIGINT AS cents
    FROM gold_fact_claims
    GROUP BY patient_id
)
SELECT patient_id, full_name, age_band, plan_type, is_chronic, total_approved, rank() OVER by_cost AS cost_rank,
       round((10000 * sum(cents) OVER by_cost // nullif(sum(cents) OVER (), 0))::BIGINT * 0.01, 1)::DECIMAL(20, 1)
           AS cumulative_cost_pct
FROM spend JOIN member_attributes USING (patient_id)
WINDOW by_cost AS (ORDER BY cents DESC NULLS FIRST)
