-- uses: checked_rows
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY entity, row_id) AS copy,
           rank() OVER (PARTITION BY entity, key, is_valid ORDER BY batch_date DESC, row_id DESC) AS recency
    FROM checked_rows
), classed AS (
    SELECT entity, batch_date,
           CASE WHEN copy > 1 THEN 'repeated' WHEN NOT is_valid THEN 'rejected' WHEN recency > 1 THEN 'superseded'
                WHEN year(fact_date) NOT BETWEEN 2022 AND 2027 THEN 'outside' ELSE 'loaded' END AS class
    FROM numbered
)
SELECT entity, batch_date, count(*) AS rows_in, count(*) FILTER (class = 'repeated') AS repeated,
       count(*) FILTER (class = 'rejected') AS rejected, count(*) FILTER (class = 'superseded') AS superseded,
       count(*) FILTER (class = 'outside') AS outside_calendar, count(*) FILTER (class = 'loaded') AS loaded
FROM classed
GROUP BY ALL
