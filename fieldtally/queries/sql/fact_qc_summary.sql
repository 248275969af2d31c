-- uses: qc_flag_summary, project_names
SELECT * FROM project_names JOIN qc_flag_summary USING (form_id)
