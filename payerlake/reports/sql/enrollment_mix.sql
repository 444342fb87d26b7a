-- uses: member_attributes
SELECT plan_type, age_band, gender, count(patient_id) AS member_count,
       count(*) FILTER (is_chronic) AS chronic_member_count
FROM member_attributes
GROUP BY ALL
