-- uses: checked_claims
WITH first_rows AS (
    SELECT * FROM checked_claims ANTI JOIN stored_claims USING (claim_id) WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY batch_date, row_id) = 1
), cells AS (
    SELECT date_trunc('month', claim_date)::DATE AS service_month,
           datediff('month', claim_date, batch_date)::INT AS lag_months, count(*) AS claim_count,
           sum(claim_amount)::DECIMAL(22, 2) AS total_claimed
    FROM first_rows WHERE year(claim_date) BETWEEN 2022 AND 2027 GROUP BY ALL
)
SELECT *,
       (sum(total_claimed) OVER (PARTITION BY service_month ORDER BY lag_months))::DECIMAL(22, 2) AS cumulative_claimed,
       cumulative_claimed / nullif(sum(total_claimed) OVER (PARTITION BY service_month), 0) AS completion
FROM cells
