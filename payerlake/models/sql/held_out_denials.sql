WITH decided AS (
    SELECT *, claim_status = 'DENIED' AS denied, if(claim_date < '2025-01-01', denied::INT, NULL) AS known
    FROM stored_claims WHERE claim_status IN ('APPROVED', 'PAID', 'DENIED'))
SELECT claim_id, denied, coalesce(avg(known) OVER (PARTITION BY provider_id), avg(known) OVER ()) AS baseline
FROM decided QUALIFY known IS NULL
