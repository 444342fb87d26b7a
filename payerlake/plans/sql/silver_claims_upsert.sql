-- uses: latest_claims
SELECT * FROM latest_claims
UNION ALL
SELECT * FROM stored_claims ANTI JOIN latest_claims USING (claim_id)
