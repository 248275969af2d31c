-- uses: dim_project, quota_vs_achievement, fact_duplicates, fact_enumerator_scorecard, regional_performance
-- uses: sync_health
WITH quotas AS (
    SELECT
        form_id,
        sum(quota_target) AS target, sum(achieved_submissions) AS achieved, sum(remaining_to_quota) AS remaining,
        count(*) FILTER (achieved_submissions < quota_target) AS behind
    FROM quota_vs_achievement
    GROUP BY form_id
),
duplicates AS (
    SELECT form_id, sum(duplicate_count) AS repeats, count(DISTINCT respondent_reference) AS people
    FROM fact_duplicates
    GROUP BY form_id
),
team AS (
    SELECT
        form_id, (200 * sum(quality_score::BIGINT) + count(*)) // (2 * count(*)) / 1e2 AS avg_quality_score,
        count(*) FILTER (quality_band IN ('watch', 'needs_review')) AS weak_enumerators
    FROM fact_enumerator_scorecard
    GROUP BY form_id
),
states AS (
    SELECT
        form_id,
        (2 * sum((approval_rate_pct * 100)::BIGINT) + count(*)) // (2 * count(*)) / 1e2 AS avg_state_approval_rate,
        count(*) FILTER (approval_band IN ('watch', 'needs_review')) AS weak_states
    FROM regional_performance
    GROUP BY form_id
)
SELECT
    form_id, project_name, sync_status,
    coalesce(target, 0)::BIGINT AS quota_target,
    coalesce(achieved, 0)::BIGINT AS achieved_submissions,
    coalesce(remaining, 0)::BIGINT AS remaining_to_quota,
    coalesce(behind, 0) AS states_behind_quota,
    coalesce(repeats, 0)::BIGINT AS duplicate_count,
    coalesce(people, 0) AS duplicated_respondents,
    avg_quality_score,
    coalesce(weak_enumerators, 0) AS enumerators_needing_review,
    avg_state_approval_rate,
    coalesce(weak_states, 0) AS states_needing_review,
    h.is_sla_breached,
    if(h.is_sla_breached, 25, 0)
        + CASE WHEN sync_status LIKE '%failed' THEN 20 WHEN sync_status = 'stale' THEN 10 ELSE 0 END
        + CASE WHEN critical_qc_flags > 0 THEN 20 WHEN high_qc_flags > 0 THEN 10 ELSE 0 END
        + if(behind > 0, 15, 0) + if(repeats > 0, 10, 0) + if(weak_enumerators > 0, 10, 0) AS operational_risk_score,
    CASE
        WHEN operational_risk_score >= 70 THEN 'critical'
        WHEN operational_risk_score >= 40 THEN 'high'
        WHEN operational_risk_score > 0 THEN 'watch'
        ELSE 'healthy'
    END AS operational_risk_band
FROM dim_project
JOIN sync_health h USING (form_id)
LEFT JOIN quotas USING (form_id)
LEFT JOIN duplicates USING (form_id)
LEFT JOIN team USING (form_id)
LEFT JOIN states USING (form_id)
