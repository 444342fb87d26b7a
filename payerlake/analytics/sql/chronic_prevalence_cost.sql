-- uses: gold_fact_claims, current_patients
WITH listed AS (
    SELECT DISTINCT patient_id,
           translate(trim(piece, ' ')[:3], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS condition_group
    FROM (SELECT patient_id, unnest(split(chronic_conditions, '|')) AS piece FROM current_patients)
    WHERE condition_group <> ''
), claims AS (
    SELECT patient_id, approved_amount,
           translate(trim(diagnosis_code, ' ')[:3], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS cause
    FROM gold_fact_claims
)
SELECT condition_group, count(DISTINCT patient_id) AS members,
       members / (SELECT count(*) FROM current_patients) AS prevalence,
       coalesce(sum(approved_amount), 0)::DECIMAL(22, 2) AS total_approved,
       coalesce(sum(approved_amount) FILTER (cause = condition_group), 0)::DECIMAL(22, 2) AS condition_approved
FROM listed LEFT JOIN claims USING (patient_id)
GROUP BY condition_group
