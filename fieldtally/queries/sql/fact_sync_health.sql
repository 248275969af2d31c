-- uses: sync_health, project_names
SELECT * EXCLUDE (is_sla_breached, health_status), 1440 AS max_lag_minutes, is_sla_breached, health_status
FROM project_names
JOIN sync_health USING (form_id)
