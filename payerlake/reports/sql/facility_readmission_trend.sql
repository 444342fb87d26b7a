-- uses: gold_fact_encounters
WITH counts AS (
    SELECT facility_id, date_trunc('quarter', admit_date)::DATE AS quarter_start, count(*) AS total_encounters,
           count(*) FILTER (is_readmission) AS readmissions,
           100 * sum(length_of_stay_days)::BIGINT // nullif(count(discharge_date), 0) AS stay
    FROM gold_fact_encounters GROUP BY ALL
), rates AS (
    SELECT * EXCLUDE (stay),
           round(10000 * readmissions // total_encounters * 0.01, 1)::DECIMAL(4, 1) AS readmission_rate_pct,
           round((10000 * sum(readmissions) OVER network // sum(total_encounters) OVER network)::BIGINT * 0.01, 1)
               ::DECIMAL(4, 1) AS network_rate_pct,
           round(stay * 0.01, 1)::DECIMAL(20, 1) AS avg_length_of_stay
    FROM counts WINDOW network AS (PARTITION BY quarter_start)
), runs AS (
    SELECT *, readmission_rate_pct > network_rate_pct AS above,
           4 * year(quarter_start) + quarter(quarter_start)
               - row_number() OVER (PARTITION BY facility_id, above ORDER BY quarter_start) AS run
    FROM rates
)
SELECT * EXCLUDE (above, run),
       if(above, row_number() OVER (PARTITION BY facility_id, above, run ORDER BY quarter_start), 0)::INT
           AS quarters_above
FROM runs
