-- uses: executive_overview, quota_vs_achievement, duplicate_respondents
SELECT
    o.form_id, total_submissions, executive_status, total_qc_flags,
    (SELECT coalesce(sum(duplicate_count), 0)::BIGINT FROM duplicate_respondents WHERE form_id = o.form_id)
        AS duplicate_count,
    coalesce(sum(q.achieved_submissions), 0)::BIGINT AS achieved_submissions,
    coalesce(sum(q.quota_target), 0)::BIGINT AS quota_target,
    (20000 * sum(q.achieved_submissions) FILTER (has_quota) + sum(q.quota_target))
        // (2 * nullif(sum(q.quota_target), 0)) / 1e2 AS achievement_rate_pct,
    coalesce(sum(q.remaining_to_quota), 0)::BIGINT AS remaining_to_quota,
    count(*) FILTER (q.achieved_submissions < q.quota_target) AS states_behind_quota
FROM executive_overview o
LEFT JOIN quota_vs_achievement q ON q.form_id = o.form_id
GROUP BY o.form_id, total_submissions, executive_status, total_qc_flags
