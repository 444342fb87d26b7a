-- uses: null_tokens
SELECT row_id, batch_date,
       list_filter([COLUMNS(* EXCLUDE (row_id, batch_date, source_file, tokens))], lambda v: v NOT IN tokens)[1]
FROM encounter_feed, (SELECT list(token) AS tokens FROM null_tokens)
