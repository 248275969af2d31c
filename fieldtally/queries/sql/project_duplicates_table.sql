-- uses: duplicate_respondents
SELECT
    form_id,
    coalesce(state_name, 'No duplicates found') AS state_name,
    respondent,
    coalesce(report.submission_count, 0) AS submission_count,
    coalesce(report.duplicate_count, 0) AS duplicate_count,
    report.form_id IS NULL AS is_placeholder
FROM registered_forms
LEFT JOIN duplicate_respondents AS report USING (form_id)
WHERE active
