-- uses: project_daily_submissions, project_names
SELECT * FROM project_names JOIN project_daily_submissions USING (form_id)
