-- uses: enrolled_pmpm, gold_fact_claims, plan_periods
WITH actual AS (
    SELECT month, plan_type, enrolled_members, claiming_members, total_approved FROM enrolled_pmpm
    UNION ALL
    SELECT month, '(none)', 0, count(DISTINCT patient_id), coalesce(sum(approved_amount), 0)::DECIMAL(22, 2)
    FROM (SELECT *, date_trunc('month', claim_date)::DATE AS month FROM gold_fact_claims) facts
    WHERE NOT EXISTS (FROM plan_periods p WHERE p.patient_id = facts.patient_id AND since <= month AND month < until)
    GROUP BY month
), planned AS (
    SELECT date_trunc('month', budget_date)::DATE AS month, plan_type, sum(budget_members)::BIGINT AS budget_members,
           sum(budget_cost)::DECIMAL(22, 2) AS budget_cost, sum(premium)::DECIMAL(22, 2) AS premium
    FROM plan_budget WHERE year(budget_date) BETWEEN 2022 AND 2027 GROUP BY ALL
), compared AS (
    SELECT coalesce(a.month, p.month) AS month, coalesce(a.plan_type, p.plan_type) AS plan_type,
           a.* EXCLUDE (month, plan_type), p.* EXCLUDE (month, plan_type),
           total_approved / nullif(enrolled_members, 0) AS pmpm,
           total_approved / nullif(claiming_members, 0) AS claimant_pmpm,
           budget_cost / nullif(budget_members, 0) AS budget_pmpm,
           premium / nullif(enrolled_members, 0) AS premium_pmpm, total_approved / nullif(premium, 0) AS loss_ratio,
           (total_approved - budget_cost)::DECIMAL(22, 2) AS cost_variance, pmpm - budget_pmpm AS pmpm_variance
    FROM actual a FULL JOIN planned p ON a.month = p.month AND a.plan_type IS NOT DISTINCT FROM p.plan_type
)
SELECT *, (sum(cost_variance) OVER (PARTITION BY plan_type, year(month) ORDER BY month))::DECIMAL(22, 2) AS ytd_variance
FROM compared
