-- uses: gold_fact_claims
WITH years AS (
    SELECT year(claim_date)::INT AS year, coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total,
           count(DISTINCT (month(claim_date), patient_id)) AS member_months,
           count(*) FILTER (claim_status = 'DENIED') / count(*) AS denial_rate
    FROM gold_fact_claims GROUP BY year
), leaders AS (
    SELECT year(claim_date) AS year, coalesce(sum(approved_amount), 0) AS cost
    FROM gold_fact_claims WHERE diagnosis_code IS NOT NULL GROUP BY year, diagnosis_code[:3]
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY cost DESC) <= 5
)
SELECT y.year, y.total AS total_approved, y.total / y.member_months AS pmpm,
       (y.total - before.total) / nullif(before.total, 0) AS cost_growth, y.denial_rate,
       (SELECT coalesce(sum(cost), 0) FROM leaders l WHERE l.year = y.year) / nullif(y.total, 0) AS top_five_share,
       (SELECT avg(if(is_readmission, 1, 0)) FROM stored_encounters WHERE year(admit_date) = y.year) AS readmission_rate
FROM years y LEFT JOIN years before ON before.year = y.year - 1
