-- uses: quota_vs_achievement, project_names, state_keys
SELECT form_id, project_name, state_key, report.* EXCLUDE (form_id)
FROM quota_vs_achievement report
JOIN project_names USING (form_id)
JOIN state_keys USING (state_name)
