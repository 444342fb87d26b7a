-- uses: checked_claims
SELECT * EXCLUDE (row_id, batch_date, errors, is_valid), (batch_date + INTERVAL 2 HOUR) AT TIME ZONE 'UTC' AS updated_at
FROM checked_claims
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY batch_date DESC, row_id DESC) = 1
