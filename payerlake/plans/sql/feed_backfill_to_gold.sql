-- uses: checked_claims, quality_gate
WITH versions AS (
    SELECT *, coalesce(batch_date, '-infinity') AS since,
           coalesce(lead(batch_date) OVER (PARTITION BY claim_id ORDER BY batch_date NULLS FIRST, row_id), 'infinity')
               AS until
    FROM (SELECT * FROM checked_claims WHERE is_valid UNION ALL BY NAME SELECT * FROM stored_claims)
)
SELECT claim_id, patient_id, claim_date, diagnosis_code, procedure_code, claim_amount, approved_amount,
       if(claim_status = 'DENIED', claim_amount, 0)::DECIMAL(12, 2) AS denied_amount, claim_status, provider_id,
       batch_date AS source_batch
FROM versions
WHERE year(claim_date) BETWEEN 2022 AND 2027
  AND EXISTS (FROM quality_gate g WHERE first_failed_entity IS NULL AND since <= g.batch_date AND g.batch_date < until)
QUALIFY since = max(since) OVER (PARTITION BY claim_id)
