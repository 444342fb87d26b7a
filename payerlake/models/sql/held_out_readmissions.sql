WITH discharges AS (
    SELECT *, EXISTS (
        FROM stored_encounters o
        WHERE o.patient_id = e.patient_id AND o.encounter_id <> e.encounter_id AND o.is_readmission
          AND o.admit_date - e.discharge_date BETWEEN 0 AND 30) AS readmitted
    FROM stored_encounters e)
SELECT encounter_id, readmitted,
       coalesce(avg(known) OVER (PARTITION BY encounter_type), avg(known) OVER ()) AS baseline
FROM (SELECT *, if(discharge_date < '2024-12-01', readmitted::INT, NULL) AS known FROM discharges)
QUALIFY discharge_date BETWEEN '2025-01-01' AND '2025-11-30'
