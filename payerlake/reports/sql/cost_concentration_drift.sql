-- uses: gold_fact_claims, current_patients
WITH spends AS (
    SELECT year(claim_date)::INT AS year, coalesce(sum(approved_amount), 0) AS spend
    FROM gold_fact_claims SEMI JOIN current_patients USING (patient_id)
    GROUP BY year, patient_id
), marked AS (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY spend DESC) <= ceil(count(*) OVER (PARTITION BY year) / 10) AS top
    FROM spends
), years AS (
    SELECT year, count(*) AS members, count(*) FILTER (top) AS top_members,
           sum(spend) FILTER (top) / nullif(sum(spend), 0) AS cost_share
    FROM marked GROUP BY year
)
SELECT y.*, y.cost_share - before.cost_share AS share_change
FROM years y LEFT JOIN years before ON before.year = y.year - 1
