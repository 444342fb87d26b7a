SELECT claim_id, lag(claim_id) OVER service AS previous_claim_id, patient_id, provider_id, claim_date,
       (claim_date - lag(claim_date) OVER service)::INT AS days_apart, approved_amount
FROM stored_claims
WHERE provider_id IS NOT NULL AND procedure_code IS NOT NULL AND claim_amount IS NOT NULL
WINDOW service AS (PARTITION BY patient_id, provider_id, procedure_code, claim_amount ORDER BY claim_date, claim_id)
QUALIFY days_apart <= 3
