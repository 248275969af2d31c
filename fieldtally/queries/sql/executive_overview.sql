-- uses: sync_lags
WITH forms AS (
    SELECT
        *,
        (SELECT count(*) FROM submissions WHERE form_id = f.form_id) AS total_submissions,
        (SELECT count(*) FROM form_versions WHERE form_id = f.form_id) AS schema_version_count,
        (SELECT max(detected_at) FROM form_versions WHERE form_id = f.form_id) AS schema_last_seen_at
    FROM sync_lags f
),
flags AS (
    SELECT
        form_id,
        count(flag_id) AS total_qc_flags,
        count(*) FILTER (severity = 'critical') AS critical_qc_flags,
        count(*) FILTER (severity = 'high') AS high_qc_flags,
        count(*) FILTER (flagged_at >= TIMESTAMPTZ '2026-03-25 00:00:00+00') AS qc_flags_last_7d,
        count(DISTINCT submission_uuid) AS flagged_submissions
    FROM forms
    LEFT JOIN qc_flags USING (form_id, client_schema)
    GROUP BY form_id
)
SELECT
    form_id, client, total_submissions, last_run_status, last_successful_sync,
    round(lag_minutes)::BIGINT AS minutes_since_last_success,
    max_lag_minutes,
    coalesce(lag_minutes > max_lag_minutes, true) AS is_sla_breached,
    flags.* EXCLUDE (form_id),
    (20000 * flagged_submissions + total_submissions) // (2 * nullif(total_submissions, 0)) / 1e2
        AS flagged_submission_rate_pct,
    schema_version_count, schema_last_seen_at,
    CASE
        WHEN last_run_status IN ('success', 'success_no_data') AND NOT is_sla_breached
            THEN if(total_submissions > 0, 'healthy', 'healthy_empty')
        WHEN last_run_status = 'failed' THEN 'failed'
        WHEN last_successful_sync IS NULL THEN 'not_synced'
        ELSE 'attention'
    END AS executive_status
FROM forms
JOIN flags USING (form_id)
