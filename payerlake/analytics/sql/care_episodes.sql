WITH days AS (
    SELECT DISTINCT patient_id,
           unnest(generate_series(admit_date, greatest(admit_date, discharge_date), INTERVAL 1 DAY))::DATE AS day
    FROM stored_encounters
), islands AS (
    SELECT *, day - (row_number() OVER (PARTITION BY patient_id ORDER BY day))::INT AS island FROM days
)
SELECT e.patient_id, min(admit_date) AS episode_start, max(greatest(admit_date, discharge_date)) AS episode_end,
       count(*) AS encounter_count, count(DISTINCT facility_id) AS facility_count,
       count(*) FILTER (is_readmission) AS flagged_readmissions
FROM stored_encounters e JOIN islands i ON i.patient_id = e.patient_id AND day = admit_date
GROUP BY e.patient_id, island
