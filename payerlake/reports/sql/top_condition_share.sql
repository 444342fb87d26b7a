-- uses: gold_fact_claims
WITH costs AS (
    SELECT date_trunc('quarter', claim_date)::DATE AS quarter_start, diagnosis_code[:3] AS diagnosis_group,
           coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved
    FROM gold_fact_claims GROUP BY ALL
), leaders AS (
    SELECT *, row_number() OVER (PARTITION BY quarter_start ORDER BY total_approved DESC, diagnosis_group) AS place,
           (SELECT nullif(sum(total_approved), 0) FROM costs q WHERE q.quarter_start = c.quarter_start) AS total
    FROM costs c WHERE diagnosis_group IS NOT NULL QUALIFY place <= 5
)
SELECT quarter_start, place::INT AS place, diagnosis_group, total_approved, total_approved / total AS cost_share,
       sum(total_approved) OVER (PARTITION BY quarter_start) / total AS top_five_share
FROM leaders
