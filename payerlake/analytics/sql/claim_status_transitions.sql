-- uses: checked_claims
WITH spells AS (
    SELECT claim_id, batch_date, row_id, claim_status FROM checked_claims WHERE is_valid
    QUALIFY claim_status IS DISTINCT FROM lag(claim_status) OVER (PARTITION BY claim_id ORDER BY batch_date, row_id)
), moves AS (
    SELECT claim_id, claim_status AS from_status, lead(claim_status) OVER in_time AS to_status,
           lead(batch_date) OVER in_time - batch_date AS days
    FROM spells WINDOW in_time AS (PARTITION BY claim_id ORDER BY batch_date, row_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT claim_id) AS claims, avg(days) AS avg_days,
       max(days)::INT AS max_days
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
