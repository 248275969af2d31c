-- uses: qc_flag_summary
SELECT
    CASE grouping(form_id, flag_date, flag_type, severity)
        WHEN 15 THEN 'total' WHEN 14 THEN 'severity' WHEN 6 THEN 'form' WHEN 10 THEN 'day' ELSE 'type'
    END AS card,
    form_id, flag_date, flag_type, severity,
    coalesce(sum(flag_count), 0)::BIGINT AS flags,
    coalesce(sum(affected_submissions), 0)::BIGINT AS affected_submissions,
    coalesce(max(rolling_7d_count), 0) AS max_rolling_7d_count
FROM qc_flag_summary
GROUP BY GROUPING SETS ((), severity, (form_id, severity), (flag_date, severity), (form_id, flag_type, severity))
UNION ALL
SELECT
    'recent', form_id, NULL, NULL, severity, sum(flag_count)::BIGINT, sum(affected_submissions)::BIGINT,
    max(rolling_7d_count)
FROM qc_flag_summary
WHERE flag_date >= DATE '2026-03-25'
GROUP BY form_id, severity
