-- uses: null_tokens
-- The added row without a row_id keeps the columns of an empty feed.
WITH cells AS (
    SELECT 'patients' AS entity, row_id, column_name, cell
    FROM (FROM patient_feed UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_date, source_file))))
    UNION ALL
    SELECT 'claims', row_id, column_name, cell
    FROM (FROM claim_feed UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_date, source_file))))
    UNION ALL
    SELECT 'encounters', row_id, column_name, cell
    FROM (FROM encounter_feed UNION ALL BY NAME SELECT NULL AS row_id)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, batch_date, source_file))))
)
SELECT entity, column_name, count(row_id) - count(cell) AS null_count, count(token) AS token_count,
       count(cell) - count(token) AS value_count, count(DISTINCT cell) FILTER (token IS NULL) AS distinct_count,
       (max(length(cell)) FILTER (token IS NULL))::INT AS max_length
FROM cells LEFT JOIN null_tokens ON cell = token
GROUP BY ALL
