-- uses: monthly_cost_trend
SELECT t.month, count(*)::INT AS months_present, sum(w.total_approved)::DECIMAL(22, 2) AS total_approved,
       sum(w.members_with_claims)::BIGINT AS member_months, sum(w.total_approved) / member_months AS pmpm_12m
FROM monthly_cost_trend t JOIN monthly_cost_trend w ON datediff('month', w.month, t.month) BETWEEN 0 AND 11
GROUP BY t.month
