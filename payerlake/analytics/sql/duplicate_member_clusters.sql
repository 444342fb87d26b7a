-- uses: current_patients
WITH RECURSIVE traits AS (
    SELECT patient_id, date_of_birth, nullif(lower(trim(first_name, ' ')), '') AS given,
           nullif(lower(trim(last_name, ' ')), '') AS family, nullif(zip_code[:5], '') AS zip
    FROM current_patients
), links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM traits a JOIN traits b USING (date_of_birth)
    WHERE if(a.given = b.given, 1, 0) + if(a.family = b.family, 1, 0) + if(a.zip = b.zip, 1, 0) >= 2
), reachable (patient_id, reached) AS (
    SELECT patient_id, patient_id FROM traits
    UNION
    SELECT patient_id, other FROM reachable JOIN links ON reached = one
)
SELECT patient_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY patient_id
