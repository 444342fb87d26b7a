-- uses: patient_cost_ranking
SELECT filter_name, filter_value, count(*) FILTER (is_top) AS top_members,
       (sum(total_approved) FILTER (is_top))::DECIMAL(22, 2) AS top_cost_amount
FROM (SELECT total_approved, cumulative_cost_pct <= 10 AS is_top, unnest(['all', 'plan']) AS filter_name,
             unnest([NULL, plan_type]) AS filter_value
      FROM patient_cost_ranking)
GROUP BY ALL
