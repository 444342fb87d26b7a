-- uses: sent_encounters
WITH typed AS (
    SELECT *,
           try_cast(regexp_extract(admit_date, '^(\d{4}-\d\d-\d\d)([T ]00:00:00)?$', 1) AS DATE) AS came,
           try_cast(regexp_extract(discharge_date, '^(\d{4}-\d\d-\d\d)([T ]00:00:00)?$', 1) AS DATE) AS went
    FROM sent_encounters
)
SELECT row_id, batch_date, encounter_id, patient_id, came AS admit_date, went AS discharge_date, encounter_type,
       facility_id, coalesce(lower(is_readmission) IN ('true', '1'), false) AS is_readmission,
       list_filter([
           ['encounter_id', CASE WHEN encounter_id IS NULL THEN 'Input should be a valid string' END],
           ['patient_id', CASE WHEN patient_id IS NULL THEN 'Input should be a valid string' END],
           ['admit_date', CASE WHEN coalesce(year(came), 0) = 0 THEN 'Input should be a valid date' END],
           ['discharge_date', CASE WHEN typed.discharge_date IS NULL THEN NULL
                                   WHEN coalesce(year(went), 0) = 0 THEN 'Input should be a valid date'
                                   WHEN went < came THEN 'Value error, discharge_date precedes admit_date' END],
           ['encounter_type', CASE WHEN encounter_type IS NULL THEN 'Input should be a valid string' END],
           ['facility_id', CASE WHEN facility_id IS NULL THEN 'Input should be a valid string' END]
       ], lambda e: e[2] IS NOT NULL) AS errors,
       errors = [] AS is_valid
FROM typed
