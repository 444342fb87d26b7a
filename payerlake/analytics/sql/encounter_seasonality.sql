-- uses: gold_fact_encounters
WITH months AS (
    SELECT if(tidy IN ('INPATIENT', 'OUTPATIENT', 'ER'), tidy, 'OTHER') AS kind, year(admit_date) AS year,
           month(admit_date)::INT AS month_of_year, count(*) AS admitted
    FROM (SELECT *, upper(trim(encounter_type, ' ')) AS tidy FROM gold_fact_encounters)
    GROUP BY ALL
), complete AS (
    SELECT kind, year, sum(admitted) AS total FROM months GROUP BY kind, year HAVING count(*) = 12
)
SELECT kind, month_of_year, count(*)::INT AS years, sum(admitted)::BIGINT AS encounters,
       avg(12 * admitted / total) AS seasonal_index
FROM months JOIN complete USING (kind, year)
GROUP BY ALL
