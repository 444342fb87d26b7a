-- uses: budget_variance
WITH priced AS (
    SELECT * FROM budget_variance WHERE enrolled_members > 0 AND premium IS NOT NULL
), levels AS (
    SELECT own.month, own.plan_type, count(*)::INT AS months_present,
           sum(past.enrolled_members)::BIGINT AS member_months,
           sum(past.total_approved) / member_months AS cost_pmpm_12m,
           sum(past.premium) / member_months AS premium_pmpm_12m
    FROM priced own JOIN priced past ON own.plan_type IS NOT DISTINCT FROM past.plan_type
         AND date_diff('month', past.month, own.month) BETWEEN 0 AND 11
    GROUP BY own.month, own.plan_type
)
SELECT own.*, own.cost_pmpm_12m / nullif(past.cost_pmpm_12m, 0) - 1 AS cost_trend,
       own.premium_pmpm_12m / nullif(past.premium_pmpm_12m, 0) - 1 AS premium_trend,
       (1 + cost_trend) / nullif(1 + premium_trend, 0) - 1 AS rate_gap
FROM levels own LEFT JOIN levels past ON own.plan_type IS NOT DISTINCT FROM past.plan_type
     AND date_diff('month', past.month, own.month) = 12 AND own.months_present = 12 AND past.months_present = 12
