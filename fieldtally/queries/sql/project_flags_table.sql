-- uses: qc_flag_summary
SELECT
    form_id,
    if(report.form_id IS NULL, DATE '2026-04-01', flag_date) AS flag_date,
    coalesce(flag_type, 'No QC flags') AS flag_type,
    coalesce(severity, 'low') AS severity,
    coalesce(report.flag_count, 0) AS flag_count,
    coalesce(report.affected_submissions, 0) AS affected_submissions,
    coalesce(report.rolling_7d_count, 0) AS rolling_7d_count,
    report.form_id IS NULL AS is_placeholder
FROM registered_forms
LEFT JOIN qc_flag_summary AS report USING (form_id)
WHERE active
