-- uses: checked_claims
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY batch_date) AS rows_seen
    FROM (SELECT DISTINCT row_id, batch_date, errors FROM checked_claims)
), counts AS (
    SELECT batch_date, '(any)' AS field_name, rows_seen, count(*) FILTER (errors <> []) AS rows_failed
    FROM lines GROUP BY ALL
    UNION ALL
    SELECT batch_date, error[1], rows_seen, count(*) FROM (SELECT *, unnest(errors) AS error FROM lines) GROUP BY ALL
)
SELECT *, rows_failed / rows_seen AS failure_rate, 10 * rows_failed > rows_seen AS alert FROM counts
