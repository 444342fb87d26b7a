-- uses: checked_rows
SELECT entity, count(row_id) AS rows_in, count(*) FILTER (NOT is_valid) AS rows_rejected,
       rows_rejected / greatest(rows_in, 1) AS rejection_rate
FROM (SELECT unnest(['patients', 'claims', 'encounters']) AS entity) LEFT JOIN checked_rows USING (entity)
GROUP BY entity
