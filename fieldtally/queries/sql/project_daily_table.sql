-- uses: project_daily_submissions
SELECT
    form_id,
    coalesce(submission_date, DATE '2026-04-01') AS submission_date,
    coalesce(report.total_submissions, 0) AS total_submissions,
    coalesce(report.approved_submissions, 0) AS approved_submissions,
    coalesce(report.rejected_submissions, 0) AS rejected_submissions,
    report.form_id IS NULL AS is_placeholder
FROM registered_forms
LEFT JOIN project_daily_submissions AS report USING (form_id)
WHERE active
