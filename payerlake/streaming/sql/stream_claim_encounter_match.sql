-- uses: null_tokens
SELECT c.row_id, if(claim_id IN (FROM null_tokens), NULL, claim_id) AS claim_id, c.encounter_id,
       count(DISTINCT e.row_id) AS matches, min(e.batch_date - c.batch_date)::INT AS wait_days
FROM claim_feed c
LEFT JOIN encounter_feed e ON e.encounter_id = c.encounter_id AND abs(e.batch_date - c.batch_date) <= 60
WHERE c.encounter_id NOT IN (FROM null_tokens)
GROUP BY c.row_id, c.claim_id, c.encounter_id
