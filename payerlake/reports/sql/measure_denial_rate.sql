-- uses: gold_fact_claims
SELECT filter_name, filter_value, count(*) AS total_claims, count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
       denied_claims / total_claims AS denial_rate
FROM (SELECT claim_status, unnest(['all', 'month', 'provider']) AS filter_name,
             unnest([NULL, strftime(claim_date, '%Y-%m'), provider_id]) AS filter_value
      FROM gold_fact_claims)
GROUP BY filter_name, filter_value
