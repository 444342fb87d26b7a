SELECT claim_id, patient_id, claim_date, diagnosis_code, procedure_code, claim_amount, approved_amount,
       if(claim_status = 'DENIED', claim_amount, 0)::DECIMAL(12, 2) AS denied_amount, claim_status, provider_id
FROM stored_claims
WHERE year(claim_date) BETWEEN 2022 AND 2027
