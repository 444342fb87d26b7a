-- uses: current_patients
SELECT patient_id, first_name || ' ' || last_name AS full_name,
       year(age(TIMESTAMP '2026-02-28', date_of_birth::TIMESTAMP))::INT AS age,
       CASE WHEN age < 18 THEN '0-17' WHEN age < 35 THEN '18-34' WHEN age < 50 THEN '35-49'
            WHEN age < 65 THEN '50-64' ELSE '65+' END AS age_band,
       gender, plan_type, zip_code,
       coalesce(len(split(nullif(chronic_conditions, ''), '|')), 0)::INT AS chronic_condition_count,
       chronic_condition_count > 0 AS is_chronic, is_current
FROM current_patients
