-- uses: executive_overview, quota_vs_achievement, project_daily_submissions
SELECT 'submissions_by_project' AS chart, form_id AS label, 'submissions' AS series, total_submissions AS value
FROM executive_overview
UNION ALL
SELECT 'quota_by_project', form_id, 'target', coalesce(sum(quota_target), 0)::BIGINT
FROM quota_vs_achievement GROUP BY form_id
UNION ALL
SELECT 'quota_by_project', form_id, 'achieved', sum(achieved_submissions)::BIGINT
FROM quota_vs_achievement GROUP BY form_id
UNION ALL
SELECT 'recent_flags', form_id, severity, count(*)
FROM qc_flags WHERE flagged_at >= TIMESTAMPTZ '2026-03-25 00:00:00+00' GROUP BY form_id, severity
UNION ALL
SELECT 'daily_trend', submission_date::VARCHAR, 'submissions', sum(total_submissions)::BIGINT
FROM project_daily_submissions GROUP BY submission_date
