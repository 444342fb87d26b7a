-- uses: gold_fact_encounters
SELECT facility_id, count(encounter_id) AS total_encounters, count(*) FILTER (is_readmission) AS readmissions,
       round(10000 * readmissions // total_encounters * 0.01, 1)::DECIMAL(4, 1) AS readmission_rate_pct,
       round(100 * sum(length_of_stay_days)::BIGINT // nullif(count(discharge_date), 0) * 0.01, 1)::DECIMAL(20, 1)
           AS avg_length_of_stay
FROM gold_fact_encounters
GROUP BY facility_id
