-- uses: typed_submissions
SELECT form_id, submission_uuid, field, value, round(z, 2) AS z_score
FROM (
    SELECT *, (value - avg(value) OVER peers) / nullif(stddev_samp(value) OVER peers, 0) AS z
    FROM (
        SELECT
            form_id, submission_uuid,
            unnest(['income', 'amount_spent', 'household_size', 'age']) AS field,
            unnest([income_number, amount_spent_number, household_size_number, age_number])::DOUBLE AS value
        FROM typed_submissions
    )
    WINDOW peers AS (PARTITION BY form_id, field)
)
WHERE abs(z) > 3
