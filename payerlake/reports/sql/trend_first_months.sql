-- uses: monthly_cost_trend
SELECT * FROM monthly_cost_trend ORDER BY month LIMIT 12
