-- uses: dim_project, sync_health, project_risk_summary
SELECT
    if(grouping(client) = 0, 'client', 'all') AS grain,
    coalesce(client, '') AS member,
    count(*) AS active_projects,
    count(*) FILTER (total_submissions > 0) AS loaded_projects,
    sum(COLUMNS('.*_qc_flags$'))::BIGINT AS "\0",
    avg(flagged_submission_rate_pct) AS avg_flagged_rate_pct,
    count(*) FILTER (h.is_sla_breached) AS sla_breaches,
    count(*) FILTER (health_status = 'failed') AS failed_syncs,
    avg(minutes_since_last_success) AS avg_minutes_since_sync,
    max(operational_risk_score) AS max_risk_score,
    count(*) FILTER (operational_risk_band IN ('critical', 'high')) AS high_risk_projects,
    count(*) FILTER (operational_risk_band <> 'healthy') AS projects_needing_attention,
    CASE
        WHEN max_risk_score >= 70 THEN 'Critical'
        WHEN max_risk_score >= 40 THEN 'High'
        WHEN max_risk_score > 0 THEN 'Watch'
        ELSE 'Healthy'
    END AS risk_label
FROM dim_project
JOIN sync_health h USING (form_id)
JOIN project_risk_summary USING (form_id)
GROUP BY ROLLUP (client)
HAVING count(*) > 0
