-- uses: gold_fact_claims, current_patients
WITH ranked AS (
    SELECT coalesce(sum(approved_amount), 0) AS spend, rank() OVER (ORDER BY spend DESC) AS place,
           count(*) OVER () AS members, sum(spend) OVER () AS total
    FROM gold_fact_claims SEMI JOIN current_patients USING (patient_id)
    GROUP BY patient_id
)
SELECT top_pct, members, count(*) AS top_members, sum(spend)::DECIMAL(22, 2) AS top_approved,
       top_approved / nullif(total, 0) AS cost_share
FROM (SELECT *, unnest([5, 10]) AS top_pct FROM ranked)
WHERE place <= ceil(members * top_pct / 100)
GROUP BY top_pct, members, total
