-- uses: sent_encounters
WITH typed AS (
    SELECT *,
           try_cast(regexp_extract(admit_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS came,
           try_cast(regexp_extract(discharge_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS went
    FROM sent_encounters
), fields AS (
    SELECT row_id, unnest([
        ['encounter_id', encounter_id, CASE WHEN encounter_id IS NULL THEN 'required'
            WHEN NOT regexp_full_match(encounter_id, 'ENC-[0-9A-F]{10}') THEN 'format' END],
        ['admit_date', admit_date, CASE WHEN admit_date IS NULL THEN 'required'
            WHEN coalesce(year(came), 0) = 0 THEN 'type' END],
        ['encounter_type', encounter_type, CASE WHEN encounter_type IS NULL THEN 'required'
            WHEN upper(encounter_type) NOT IN ('INPATIENT', 'OUTPATIENT', 'ER') THEN 'allowed' END],
        ['discharge_date', discharge_date, CASE WHEN discharge_date IS NULL THEN NULL
            WHEN coalesce(year(went), 0) = 0 THEN 'type'
            WHEN year(came) > 0 AND went - came NOT BETWEEN 0 AND 30 THEN 'range' END],
        ['is_readmission', is_readmission,
            CASE WHEN lower(is_readmission) NOT IN ('true', 'false', '1', '0') THEN 'allowed' END]
    ]) AS field
    FROM typed
)
SELECT DISTINCT row_id, field[1] AS field_name, field[3] AS error_code, field[2] AS raw_value
FROM fields
WHERE field[3] IS NOT NULL
