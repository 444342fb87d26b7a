-- uses: latest_claims
SELECT make_date(year(claim_date), month(claim_date), 1) AS month, count(DISTINCT patient_id) AS members_with_claims,
       count(claim_id) AS claim_count, sum(claim_amount)::DECIMAL(22, 2) AS total_claimed,
       sum(approved_amount)::DECIMAL(22, 2) AS total_approved, total_approved / members_with_claims AS pmpm_approved
FROM latest_claims
WHERE year(claim_date) BETWEEN 2022 AND 2027
GROUP BY month
