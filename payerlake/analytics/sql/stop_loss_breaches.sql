-- uses: gold_fact_claims
WITH running AS (
    SELECT patient_id, year(claim_date)::INT AS year, claim_date,
           sum(approved_amount) OVER (PARTITION BY patient_id, year ORDER BY claim_date) AS so_far,
           sum(approved_amount) OVER (PARTITION BY patient_id, year) AS total
    FROM gold_fact_claims
)
SELECT patient_id, year, min(claim_date) AS breach_date,
       arg_min(so_far, claim_date)::DECIMAL(22, 2) AS approved_at_breach,
       total::DECIMAL(22, 2) AS total_approved, greatest(total - 20000, 0)::DECIMAL(22, 2) AS excess_amount
FROM running
WHERE so_far > 20000
GROUP BY patient_id, year, total
