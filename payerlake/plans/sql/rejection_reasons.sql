-- uses: checked_rows
SELECT DISTINCT entity[:-2] AS entity, row_id, batch_date,
       array_to_string([format('(''{}'',): {}', e[1], e[2]) FOR e IN errors], '; ') AS rejection_reason
FROM checked_rows
WHERE NOT is_valid
