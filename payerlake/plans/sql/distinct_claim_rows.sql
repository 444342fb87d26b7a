-- uses: null_tokens
WITH sent AS (
    SELECT row_id, batch_date, source_file,
           list_filter([COLUMNS(* EXCLUDE (row_id, batch_date, source_file, tokens))], lambda v: v NOT IN tokens)[1]
    FROM claim_feed, (SELECT list(token) AS tokens FROM null_tokens)
)
SELECT min(row_id) AS row_id, * EXCLUDE (row_id) FROM sent GROUP BY ALL
