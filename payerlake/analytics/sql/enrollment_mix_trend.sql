-- uses: plan_periods
WITH plans AS (
    SELECT quarter_start, patient_id, coalesce(plan_type, '(unknown)') AS plan
    FROM generate_series(DATE '2022-01-01', DATE '2028-01-01', INTERVAL 3 MONTH) starts (quarter_start)
    JOIN plan_periods ON since <= quarter_start AND quarter_start < until
    QUALIFY surrogate_key = max(surrogate_key) OVER (PARTITION BY quarter_start, patient_id)
), next_plans AS (
    SELECT quarter_start - INTERVAL 3 MONTH AS quarter_start, patient_id, plan AS next_plan FROM plans
)
SELECT quarter_start::DATE AS quarter_start, coalesce(plan, '(none)') AS from_plan,
       coalesce(next_plan, '(none)') AS to_plan, count(*) AS members
FROM plans FULL JOIN next_plans USING (quarter_start, patient_id)
WHERE year(quarter_start) BETWEEN 2022 AND 2027 AND (from_plan <> '(none)' OR to_plan <> '(none)')
GROUP BY ALL
