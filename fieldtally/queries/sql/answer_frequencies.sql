SELECT
    form_id, field_name, value,
    count(*) AS frequency,
    row_number() OVER (PARTITION BY form_id, field_name ORDER BY frequency DESC, value) AS place
FROM submissions
UNPIVOT (
    value FOR field_name IN (review_status, state, sta, reg, region, household_size, awareness_score, preference_score)
)
GROUP BY form_id, field_name, value
