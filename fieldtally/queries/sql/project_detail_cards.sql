-- uses: quota_vs_achievement, regional_performance, achievements_by_interviewer, project_daily_submissions
-- uses: duplicate_respondents, enumerator_scorecard, qc_flag_summary
WITH charts (form_id, card, label, first_value, second_value) AS (
    SELECT form_id, 'quota', state_name, quota_target, achieved_submissions FROM quota_vs_achievement WHERE has_quota
    UNION ALL
    SELECT form_id, 'state', state_name, total_submissions, approved_submissions FROM regional_performance
    UNION ALL
    SELECT form_id, 'interviewer', interviewer, sum(total_submissions), sum(approved_submissions)
    FROM achievements_by_interviewer GROUP BY form_id, interviewer
    UNION ALL
    SELECT form_id, 'daily', submission_date::VARCHAR, total_submissions, approved_submissions
    FROM project_daily_submissions
    UNION ALL
    SELECT form_id, 'duplicates', state_name, submission_count, duplicate_count FROM duplicate_respondents
    UNION ALL
    SELECT form_id, 'scorecard', enumerator_id, total_submissions, total_flags FROM enumerator_scorecard
    UNION ALL
    SELECT form_id, 'flags', flag_type, flag_count, affected_submissions FROM qc_flag_summary
),
cards AS (
    SELECT form_id, unnest(['quota', 'state', 'interviewer', 'daily', 'duplicates', 'scorecard', 'flags']) AS card
    FROM registered_forms
    WHERE active
)
SELECT
    form_id, card,
    coalesce(c.label, CASE card
        WHEN 'quota' THEN 'No quota loaded'
        WHEN 'daily' THEN '2026-04-01'
        WHEN 'duplicates' THEN 'No duplicates found'
        WHEN 'flags' THEN 'No QC flags'
        ELSE 'No submissions yet'
    END) AS label,
    coalesce(first_value, 0)::BIGINT AS first_value,
    coalesce(second_value, 0)::BIGINT AS second_value,
    c.label IS NULL AS is_placeholder
FROM cards
LEFT JOIN charts c USING (form_id, card)
