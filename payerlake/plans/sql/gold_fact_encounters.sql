SELECT * EXCLUDE (updated_at), (discharge_date - admit_date)::INT AS length_of_stay_days
FROM stored_encounters
WHERE year(admit_date) BETWEEN 2022 AND 2027
