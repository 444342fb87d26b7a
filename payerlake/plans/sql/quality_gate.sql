-- uses: checked_rows
WITH rates AS (
    SELECT batch_date, entity, place, count(row_id) AS rows_in, count(*) FILTER (NOT is_valid) AS rows_rejected,
           rows_rejected / greatest(rows_in, 1) AS rejection_rate, 10 * rows_rejected <= rows_in AS passed
    FROM (SELECT unnest(['patients', 'claims', 'encounters']) AS entity, unnest([1, 2, 3]) AS place, batch_date
          FROM (SELECT DISTINCT batch_date FROM checked_rows))
    LEFT JOIN checked_rows USING (batch_date, entity)
    GROUP BY batch_date, entity, place
)
SELECT * EXCLUDE (place),
       arg_min(entity, place) FILTER (NOT passed) OVER (PARTITION BY batch_date) AS first_failed_entity
FROM rates
