-- uses: sync_lags
SELECT
    form_id, client, last_run_status, last_successful_sync, last_attempted_at,
    round(lag_minutes)::BIGINT AS minutes_since_last_success,
    coalesce(lag_minutes > 1440, true) AS is_sla_breached,
    CASE
        WHEN last_run_status = 'failed' THEN 'failed'
        WHEN is_sla_breached THEN 'stale'
        WHEN last_run_status IN ('success', 'success_no_data') THEN 'healthy'
        ELSE 'attention'
    END AS health_status
FROM sync_lags
