-- uses: executive_overview, project_names
SELECT
    form_id, project_name, total_submissions,
    if(total_submissions > 0, 'loaded', 'empty') AS data_status,
    CASE
        WHEN last_run_status = 'failed' THEN if(total_submissions > 0, 'loaded_last_sync_failed', 'failed')
        WHEN last_successful_sync IS NULL THEN 'not_synced'
        WHEN is_sla_breached THEN 'stale'
        WHEN last_run_status IN ('success', 'success_no_data') THEN 'healthy'
        ELSE 'attention'
    END AS sync_status,
    CASE
        WHEN sync_status = 'loaded_last_sync_failed' THEN 'loaded - sync needs attention'
        WHEN total_submissions > 0 THEN if(is_sla_breached, 'loaded - stale sync', 'loaded - healthy')
        WHEN sync_status = 'failed' THEN 'no data - sync failed'
        WHEN sync_status = 'not_synced' THEN 'no data - not synced'
        ELSE 'no data'
    END AS dashboard_status,
    is_sla_breached, total_qc_flags, critical_qc_flags, high_qc_flags, flagged_submission_rate_pct
FROM executive_overview
JOIN project_names USING (form_id)
