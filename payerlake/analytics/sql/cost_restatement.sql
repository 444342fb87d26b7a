-- uses: silver_claims_upsert
WITH claims AS (
    SELECT date_trunc('month', b.claim_date)::DATE AS was_in, coalesce(b.approved_amount, 0) AS was,
           date_trunc('month', a.claim_date)::DATE AS now_in, coalesce(a.approved_amount, 0) AS now
    FROM silver_claims_upsert a LEFT JOIN stored_claims b USING (claim_id)
), entries AS (
    SELECT was_in AS month, was AS approved_before, if(now_in <> was_in, was, 0) AS moved_out,
           if(now_in = was_in, now - was, 0) AS repriced
    FROM claims
    UNION ALL BY NAME
    SELECT now_in AS month, if(was_in IS NULL, now, 0) AS new_claims, if(now_in <> was_in, now, 0) AS moved_in,
           now AS approved_after
    FROM claims
)
SELECT month, coalesce(sum(COLUMNS(* EXCLUDE (month))), 0)::DECIMAL(22, 2)
FROM (SELECT month, approved_before, new_claims, moved_in, moved_out, repriced, approved_after FROM entries)
WHERE year(month) BETWEEN 2022 AND 2027
GROUP BY month
