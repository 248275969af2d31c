-- uses: title_cases
SELECT form_id, title AS project_name
FROM (SELECT form_id FROM registered_forms UNION SELECT form_id FROM state_quotas UNION SELECT form_id FROM qc_flags)
JOIN title_cases ON text = replace(form_id, '_', ' ')
