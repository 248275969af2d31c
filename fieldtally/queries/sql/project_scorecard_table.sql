-- uses: enumerator_scorecard
SELECT
    form_id,
    coalesce(enumerator_id, 'No submissions yet') AS enumerator_id,
    coalesce(report.total_submissions, 0) AS total_submissions,
    coalesce(report.total_flags, 0) AS total_flags,
    coalesce(report.critical_flags, 0) AS critical_flags,
    coalesce(report.high_flags, 0) AS high_flags,
    coalesce(report.medium_flags, 0) AS medium_flags,
    flag_rate,
    quality_score,
    coalesce(report.rank_in_form, 0) AS rank_in_form,
    report.form_id IS NULL AS is_placeholder
FROM registered_forms
LEFT JOIN enumerator_scorecard AS report USING (form_id)
WHERE active
