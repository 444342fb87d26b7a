-- uses: monthly_cost_trend
SELECT t.month, t.total_approved,
       (t.total_approved - m.total_approved) / nullif(m.total_approved, 0) AS mom_growth,
       (t.total_approved - y.total_approved) / nullif(y.total_approved, 0) AS yoy_growth
FROM monthly_cost_trend t
LEFT JOIN monthly_cost_trend m ON m.month = t.month - INTERVAL 1 MONTH
LEFT JOIN monthly_cost_trend y ON y.month = t.month - INTERVAL 1 YEAR
