-- uses: gold_fact_claims
WITH claims AS (
    SELECT provider_id, if(claim_status = 'DENIED', 1, 0) AS denied, avg(denied) OVER () AS p FROM gold_fact_claims
)
SELECT provider_id, count(*) AS total_claims, sum(denied)::BIGINT AS denied_claims, avg(denied) AS denial_rate,
       (denied_claims - total_claims * p) / nullif(sqrt(total_claims * p * (1 - p)), 0) AS z_score,
       coalesce(total_claims >= 30 AND z_score > 3, false) AS is_outlier
FROM claims
WHERE provider_id IS NOT NULL
GROUP BY provider_id, p
