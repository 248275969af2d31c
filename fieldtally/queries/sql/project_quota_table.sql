-- uses: quota_vs_achievement
SELECT
    form_id,
    coalesce(state_name, 'No quota or submissions yet') AS state_name,
    coalesce(wave_name, 'default') AS wave_name,
    quota_target,
    coalesce(achieved_submissions, 0) AS achieved_submissions,
    coalesce(approved_submissions, 0) AS approved_submissions,
    achievement_rate_pct, remaining_to_quota,
    coalesce(quota_status, 'no_data') AS quota_status,
    has_quota IS NULL AS is_placeholder
FROM registered_forms
LEFT JOIN quota_vs_achievement USING (form_id)
WHERE active
