-- uses: executive_overview, quota_vs_achievement
SELECT *
FROM (
    SELECT
        coalesce(sum(o.total_submissions), 0)::BIGINT AS total_submissions,
        count(*) FILTER (o.total_submissions > 0) AS projects_with_data,
        count(*) FILTER (executive_status NOT LIKE 'healthy%') AS projects_needing_attention,
        coalesce(sum(total_qc_flags), 0)::BIGINT AS total_qc_flags
    FROM executive_overview o
)
POSITIONAL JOIN (
    SELECT
        coalesce(sum(quota_target), 0)::BIGINT AS total_quota,
        coalesce(sum(q.achieved_submissions), 0)::BIGINT AS achieved_submissions,
        (20000 * sum(q.achieved_submissions) FILTER (has_quota) + total_quota) // (2 * nullif(total_quota, 0)) / 1e2
            AS achievement_rate_pct,
        count(*) FILTER (q.achieved_submissions < quota_target) AS states_behind_quota
    FROM quota_vs_achievement q
)
