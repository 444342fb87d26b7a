-- uses: gold_fact_encounters, member_attributes
WITH cases AS (
    SELECT facility_id, coalesce(is_readmission, false)::INT AS flagged, age_band, is_chronic,
           if(upper(trim(encounter_type, ' ')) IN ('INPATIENT', 'OUTPATIENT', 'ER'),
              upper(trim(encounter_type, ' ')), 'OTHER') AS kind
    FROM gold_fact_encounters LEFT JOIN member_attributes USING (patient_id)
)
SELECT facility_id, count(*) AS encounters, sum(flagged)::BIGINT AS readmissions, sum(risk) AS expected_readmissions,
       readmissions / nullif(expected_readmissions, 0) AS observed_to_expected
FROM (SELECT *, avg(flagged) OVER (PARTITION BY kind, age_band, is_chronic) AS risk FROM cases)
GROUP BY facility_id
