-- uses: plan_periods
WITH cells AS (
    SELECT quarter_start, patient_id, plan_type,
           CASE WHEN year(age(quarter_start, date_of_birth::TIMESTAMP)) < 18 THEN '0-17'
                WHEN year(age(quarter_start, date_of_birth::TIMESTAMP)) < 35 THEN '18-34'
                WHEN year(age(quarter_start, date_of_birth::TIMESTAMP)) < 50 THEN '35-49'
                WHEN year(age(quarter_start, date_of_birth::TIMESTAMP)) < 65 THEN '50-64' ELSE '65+' END AS age_band
    FROM generate_series(DATE '2022-01-01', DATE '2028-01-01', INTERVAL 3 MONTH) starts (quarter_start)
    JOIN plan_periods ON since <= quarter_start AND quarter_start < until
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY quarter_start, patient_id)
), ends AS (
    SELECT *, true AS opens FROM cells
    UNION ALL SELECT * REPLACE (quarter_start - INTERVAL 3 MONTH AS quarter_start), false FROM cells
), moves AS (
    SELECT own.*, CASE WHEN other.opens IS NULL THEN 'absent' WHEN own.age_band <> other.age_band THEN 'aged'
                       WHEN own.plan_type IS DISTINCT FROM other.plan_type THEN 'switched' END AS change
    FROM ends own LEFT JOIN ends other
         ON own.quarter_start = other.quarter_start AND own.patient_id = other.patient_id AND own.opens <> other.opens
), counts AS (
    SELECT quarter_start::DATE AS quarter_start, plan_type, age_band, count(*) FILTER (opens) AS opening_members,
           count(*) FILTER (NOT opens AND change = 'absent') AS joined,
           count(*) FILTER (opens AND change = 'absent') AS departed,
           count(*) FILTER (NOT opens AND change = 'aged') AS aged_in,
           count(*) FILTER (opens AND change = 'aged') AS aged_out,
           count(*) FILTER (NOT opens AND change = 'switched') AS switched_in,
           count(*) FILTER (opens AND change = 'switched') AS switched_out,
           count(*) FILTER (NOT opens) AS closing_members
    FROM moves WHERE year(quarter_start) BETWEEN 2022 AND 2027 GROUP BY ALL
)
SELECT *, closing_members / nullif(sum(closing_members) OVER (PARTITION BY quarter_start), 0) AS closing_share
FROM counts
