SELECT entity, year(day)::INT AS year, year(day) BETWEEN 2022 AND 2027 AS in_calendar, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY entity) AS row_share
FROM (SELECT 'claims' AS entity, claim_date AS day FROM stored_claims
      UNION ALL
      SELECT 'encounters', admit_date FROM stored_encounters)
GROUP BY entity, year(day)
