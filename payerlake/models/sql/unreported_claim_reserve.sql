WITH dated AS (
    SELECT *, make_timestamp(epoch_us(updated_at))::DATE AS loaded_on, max(loaded_on) OVER () AS valued_on
    FROM stored_claims WHERE updated_at IS NOT NULL
), loaded AS (
    SELECT date_trunc('month', claim_date)::DATE AS service_month, coalesce(approved_amount, 0) AS approved,
           date_diff('month', claim_date, valued_on)::INT AS age_months,
           date_diff('month', claim_date, loaded_on) AS lag
    FROM dated WHERE year(claim_date) BETWEEN 2022 AND 2027 AND claim_date <= valued_on
), months AS (
    SELECT service_month, age_months, sum(approved)::DECIMAL(22, 2) AS reported_approved FROM loaded GROUP BY ALL
), usual AS (
    SELECT sum(reported_approved::DOUBLE ** 2) / nullif(sum(abs(reported_approved)), 0) AS month_cost FROM months
), steps AS (
    SELECT step, sum(approved) FILTER (lag <= step)::DOUBLE AS behind,
           sum(approved) FILTER (lag = step + 1)::DOUBLE AS added,
           1 + added * behind / nullif(behind ** 2 + (FROM usual) ** 2, 0) AS growth
    FROM (SELECT unnest(range(max(age_months))) AS step FROM months) JOIN loaded ON age_months > step
    GROUP BY step
), developed AS (
    SELECT *, (SELECT coalesce(product(growth), 1) FROM steps WHERE step >= age_months) AS development_factor
    FROM months
)
SELECT *, reported_approved * development_factor AS ultimate_approved,
       reported_approved * (development_factor - 1) AS reserve
FROM developed
