-- uses: null_tokens
WITH sent AS (
    SELECT row_id, batch_date,
           list_filter([COLUMNS(* EXCLUDE (row_id, batch_date, source_file, tokens))], lambda v: v NOT IN tokens)[1]
    FROM patient_feed, (SELECT list(token) AS tokens FROM null_tokens)
), typed AS (
    SELECT *,
           try_cast(regexp_extract(date_of_birth, '^(\d{4}-\d\d-\d\d)([T ]00:00:00)?$', 1) AS DATE) AS born,
           try_cast(regexp_extract(plan_start_date, '^(\d{4}-\d\d-\d\d)([T ]00:00:00)?$', 1) AS DATE) AS started
    FROM sent
)
SELECT row_id, batch_date, patient_id, first_name, last_name, born AS date_of_birth, upper(gender) AS gender,
       upper(plan_type) AS plan_type, started AS plan_start_date, zip_code, chronic_conditions,
       list_filter([
           ['patient_id', CASE WHEN patient_id IS NULL THEN 'Input should be a valid string' END],
           ['first_name', CASE WHEN first_name IS NULL THEN 'Input should be a valid string' END],
           ['last_name', CASE WHEN last_name IS NULL THEN 'Input should be a valid string' END],
           ['date_of_birth', CASE WHEN coalesce(year(born), 0) = 0 THEN 'Input should be a valid date'
                                  WHEN born > batch_date THEN 'Value error, date_of_birth is in the future'
                                  WHEN year(born) < 1900 THEN 'Value error, date_of_birth implausibly old' END],
           ['gender', CASE WHEN gender IS NULL THEN 'Input should be a valid string'
                           WHEN upper(gender) NOT IN ('M', 'F', 'O')
                           THEN format('Value error, invalid gender ''{}''', gender) END],
           ['plan_type', CASE WHEN plan_type IS NULL THEN 'Input should be a valid string'
                              WHEN upper(plan_type) NOT IN ('HMO', 'PPO', 'EPO', 'POS')
                              THEN format('Value error, invalid plan_type ''{}''', plan_type) END],
           ['plan_start_date', CASE WHEN coalesce(year(started), 0) = 0 THEN 'Input should be a valid date' END],
           ['zip_code', CASE WHEN zip_code IS NULL THEN 'Input should be a valid string'
                             WHEN length(zip_code) < 5 THEN 'String should have at least 5 characters'
                             WHEN length(zip_code) > 10 THEN 'String should have at most 10 characters' END]
       ], lambda e: e[2] IS NOT NULL) AS errors,
       errors = [] AS is_valid
FROM typed
