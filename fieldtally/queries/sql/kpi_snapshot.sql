-- uses: quota_vs_achievement, dim_project, project_risk_summary
SELECT TIMESTAMPTZ '2026-04-01 00:00:00+00' AS snapshot_at, *
FROM (
    SELECT
        coalesce(sum(quota_target), 0)::BIGINT AS total_quota,
        coalesce(sum(COLUMNS('.*_submissions$')), 0)::BIGINT AS "\0",
        (20000 * sum(q.achieved_submissions) + total_quota) // (2 * nullif(total_quota, 0)) / 1e2
            AS achievement_rate_pct,
        coalesce(sum(remaining_to_quota), 0)::BIGINT AS remaining_to_quota,
        count(*) FILTER (q.achieved_submissions < quota_target) AS states_behind_quota
    FROM quota_vs_achievement q
)
POSITIONAL JOIN (
    SELECT
        count(DISTINCT project_name) AS active_projects,
        count(DISTINCT project_name) FILTER (total_submissions > 0) AS loaded_projects,
        coalesce(sum(COLUMNS('.*_qc_flags$')), 0)::BIGINT AS "\0"
    FROM dim_project
)
POSITIONAL JOIN (
    SELECT
        coalesce(sum(COLUMNS('duplicate_count|.*_needing_review')), 0)::BIGINT AS "\0",
        coalesce(max(operational_risk_score), 0) AS max_project_risk_score,
        count(*) FILTER (operational_risk_score >= 40) AS high_risk_projects
    FROM project_risk_summary
)
