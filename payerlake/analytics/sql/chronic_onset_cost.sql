WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY effective_from, surrogate_key) AS place
    FROM stored_patients
), onsets AS (
    SELECT patient_id, (min(effective_from) AT TIME ZONE 'UTC')::DATE AS onset_date
    FROM versions WHERE chronic_conditions <> '' GROUP BY patient_id HAVING min(place) > 1
), claims AS (
    SELECT *, onset_date - claim_date BETWEEN 1 AND 180 AS before, claim_date - onset_date BETWEEN 0 AND 179 AS after
    FROM onsets LEFT JOIN stored_claims USING (patient_id)
)
SELECT patient_id, onset_date, count(*) FILTER (before) AS claims_before, count(*) FILTER (after) AS claims_after,
       coalesce(sum(approved_amount) FILTER (before), 0)::DECIMAL(22, 2) AS approved_before,
       coalesce(sum(approved_amount) FILTER (after), 0)::DECIMAL(22, 2) AS approved_after
FROM claims
GROUP BY ALL
