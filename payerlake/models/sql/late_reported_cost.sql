SELECT sum(approved_amount)::DOUBLE AS approved
FROM stored_claims
WHERE year(claim_date) = 2024 AND updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
