WITH claims AS (SELECT *, diagnosis_code[:3] AS code, date_trunc('month', claim_date) AS served FROM stored_claims)
SELECT g.code AS diagnosis_group, month::DATE AS month,
       coalesce(sum(approved_amount) FILTER (served = month), 0)::DECIMAL(22, 2) AS actual_approved,
       coalesce(sum(approved_amount) FILTER (served = month - INTERVAL 1 YEAR), 0)::DOUBLE AS baseline
FROM (SELECT DISTINCT code, unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)) AS month
      FROM claims WHERE year(served) IN (2023, 2024)) g
LEFT JOIN claims c ON c.code IS NOT DISTINCT FROM g.code AND month(served) = month(month)
GROUP BY ALL
