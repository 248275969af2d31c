SELECT
    form_id, client, client_schema, last_run_status, last_successful_sync,
    s.updated_at AS last_attempted_at,
    coalesce(max_lag_minutes, 1440) AS max_lag_minutes,
    (
        epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00')
        - epoch_us(if(last_run_status = 'success_no_data', last_attempted_at, last_successful_sync))
    ) / 6e7 AS lag_minutes
FROM registered_forms
LEFT JOIN sync_state s USING (form_id)
WHERE active
