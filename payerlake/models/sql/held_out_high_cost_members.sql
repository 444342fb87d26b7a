SELECT patient_id, coalesce(sum(approved_amount) FILTER (year(claim_date) = 2025), 0) >= 10000 AS high_cost,
       coalesce(sum(approved_amount) FILTER (year(claim_date) = 2024), 0)::DOUBLE AS baseline
FROM stored_claims GROUP BY patient_id HAVING bool_or(year(claim_date) = 2024)
