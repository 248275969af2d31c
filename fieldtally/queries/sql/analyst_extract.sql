-- uses: typed_submissions
SELECT
    form_id, submission_uuid,
    md5(concat(form_id, '-', submission_uuid)) AS row_key,
    md5(concat(form_id, '-', respondent_id, '-', household_id)) AS respondent_key,
    nullif(review_status, '') AS review_status,
    nullif(region, '') AS region,
    nullif(comments, '') AS comments,
    (coalesce(income_number, 0) - coalesce(amount_spent_number, 0))::DOUBLE AS income_left,
    amount_spent_number::DOUBLE / nullif(household_size_number, 0) AS spend_per_person
FROM typed_submissions
