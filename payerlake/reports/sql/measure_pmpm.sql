-- uses: monthly_cost_trend
SELECT period, sum(cost)::DECIMAL(22, 2) AS total_approved, sum(members_with_claims)::BIGINT AS member_months,
       sum(cost) / member_months AS pmpm
FROM (SELECT total_approved AS cost, members_with_claims,
             unnest(['all', year(month)::TEXT, year(month) || '-Q' || quarter(month)]) AS period
      FROM monthly_cost_trend)
GROUP BY period
