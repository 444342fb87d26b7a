-- uses: gold_fact_claims
WITH steps AS (
    SELECT lag(provider_id) OVER in_time AS source, provider_id AS target,
           claim_date - lag(claim_date) OVER in_time AS days
    FROM gold_fact_claims
    WHERE provider_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY claim_date, claim_id)
)
SELECT source, target, count(*) AS handoffs FROM steps WHERE source <> target AND days <= 30 GROUP BY ALL
