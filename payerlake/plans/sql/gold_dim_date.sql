SELECT date_key, year(date_key)::INT AS year, quarter(date_key)::INT AS quarter, month(date_key)::INT AS month,
       rpad(monthname(date_key), 9, ' ') AS month_name, day(date_key)::INT AS day,
       week(date_key)::INT AS week_of_year, isodow(date_key) > 5 AS is_weekend,
       (SELECT count(*) FROM stored_claims WHERE claim_date = date_key) AS claim_count,
       (SELECT count(*) FROM stored_encounters WHERE admit_date = date_key) AS encounter_count
FROM (SELECT unnest(range(DATE '2022-01-01', DATE '2028-01-01', INTERVAL 1 DAY))::DATE AS date_key)
