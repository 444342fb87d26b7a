-- uses: checked_claims
SELECT row_id, batch_date, is_valid, list_string_agg([e[1] FOR e IN errors]) AS failed_fields,
       if(is_valid, COLUMNS(* EXCLUDE (row_id, batch_date, errors, is_valid)), NULL)
FROM checked_claims
