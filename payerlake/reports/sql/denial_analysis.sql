-- uses: gold_fact_claims
SELECT month, provider_id, count(*) FILTER (denied) AS denied_claims, count(claim_id) AS total_claims,
       round(10000 * denied_claims // total_claims * 0.01, 1)::DECIMAL(4, 1) AS denial_rate_pct,
       (sum(claim_amount) FILTER (denied))::DECIMAL(22, 2) AS denied_amount
FROM (SELECT *, make_date(year(claim_date), month(claim_date), 1) AS month, claim_status = 'DENIED' AS denied
      FROM gold_fact_claims)
GROUP BY month, provider_id
