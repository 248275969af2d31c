-- uses: typed_submissions, placeholders
SELECT
    form_id, submission_uuid, updated_at, enumerator,
    respondent_phone AS phone,
    submission_date_time::DATE AS submission_day,
    trim(respondent_phone, ' ') <> '' AND lower(trim(respondent_phone, ' ')) NOT IN (FROM placeholders) AS is_real
FROM typed_submissions
WHERE respondent_phone IS NOT NULL AND submission_date_time IS NOT NULL
