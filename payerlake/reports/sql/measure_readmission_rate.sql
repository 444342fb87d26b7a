-- uses: gold_fact_encounters
SELECT filter_name, filter_value, count(*) AS total_encounters, count(*) FILTER (is_readmission) AS readmissions,
       readmissions / total_encounters AS readmission_rate
FROM (SELECT is_readmission, unnest(['all', 'facility', 'type']) AS filter_name,
             unnest([NULL, facility_id, encounter_type]) AS filter_value
      FROM gold_fact_encounters)
GROUP BY filter_name, filter_value
