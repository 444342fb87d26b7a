-- uses: silver_claims_upsert
SELECT * FROM silver_claims_upsert
