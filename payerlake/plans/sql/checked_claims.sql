-- uses: null_tokens
WITH sent AS (
    SELECT row_id, batch_date,
           list_filter([COLUMNS(* EXCLUDE (row_id, batch_date, source_file, tokens))], lambda v: v NOT IN tokens)[1]
    FROM claim_feed, (SELECT list(token) AS tokens FROM null_tokens)
), shaped AS (
    SELECT *,
           try_cast(regexp_extract(claim_date, '^(\d{4}-\d\d-\d\d)([T ]00:00:00)?$', 1) AS DATE) AS served,
           nullif(regexp_extract(claim_amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') AS claimed,
           nullif(regexp_extract(approved_amount, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '') AS approved
    FROM sent
), typed AS (
    SELECT *,
           try_cast(round(try_cast(claimed AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS claimed_cents,
           try_cast(round(try_cast(approved AS DECIMAL(38, 20)), 2) AS DECIMAL(12, 2)) AS approved_cents,
           CASE WHEN claimed::DOUBLE < 0 THEN 'Input should be greater than or equal to 0'
                WHEN claimed_cents IS NULL THEN 'Input should be a valid number' END AS claimed_error
    FROM shaped
)
SELECT row_id, batch_date, claim_id, patient_id, encounter_id, served AS claim_date, diagnosis_code, procedure_code,
       claimed_cents AS claim_amount, approved_cents AS approved_amount, upper(claim_status) AS claim_status,
       provider_id,
       list_filter([
           ['claim_id', CASE WHEN claim_id IS NULL THEN 'Input should be a valid string' END],
           ['patient_id', CASE WHEN patient_id IS NULL THEN 'Input should be a valid string' END],
           ['encounter_id', CASE WHEN encounter_id IS NULL THEN 'Input should be a valid string' END],
           ['claim_date', CASE WHEN coalesce(year(served), 0) = 0 THEN 'Input should be a valid date' END],
           ['diagnosis_code', CASE WHEN diagnosis_code IS NULL THEN 'Input should be a valid string' END],
           ['claim_amount', claimed_error],
           ['approved_amount', CASE WHEN approved::DOUBLE < 0 THEN 'Input should be greater than or equal to 0'
                                    WHEN approved_cents IS NULL THEN 'Input should be a valid number'
                                    WHEN claimed_error IS NULL AND approved::DOUBLE > claimed::DOUBLE
                                    THEN 'Value error, approved_amount exceeds claim_amount' END],
           ['claim_status', CASE WHEN claim_status IS NULL THEN 'Input should be a valid string'
                                 WHEN upper(claim_status) NOT IN ('SUBMITTED', 'APPROVED', 'DENIED', 'PAID', 'PENDING')
                                 THEN format('Value error, invalid claim_status ''{}''', claim_status) END],
           ['provider_id', CASE WHEN provider_id IS NULL THEN 'Input should be a valid string' END]
       ], lambda e: e[2] IS NOT NULL) AS errors,
       errors = [] AS is_valid
FROM typed
