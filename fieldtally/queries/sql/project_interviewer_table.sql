-- uses: achievements_by_interviewer
SELECT
    form_id,
    coalesce(interviewer, 'No submissions yet') AS interviewer,
    coalesce(report.total_submissions, 0) AS total_submissions,
    coalesce(report.approved_submissions, 0) AS approved_submissions,
    coalesce(report.rejected_submissions, 0) AS rejected_submissions,
    report.form_id IS NULL AS is_placeholder
FROM registered_forms
LEFT JOIN (
    SELECT form_id, interviewer, sum(COLUMNS('.*_submissions$'))::BIGINT AS "\0"
    FROM achievements_by_interviewer
    GROUP BY form_id, interviewer
) AS report USING (form_id)
WHERE active
