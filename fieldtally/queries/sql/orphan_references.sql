SELECT 'flag_submission' AS relation, form_id, submission_uuid AS missing_value, count(*) AS child_rows
FROM qc_flags ANTI JOIN submissions USING (form_id, submission_uuid)
WHERE severity <> 'low'
GROUP BY form_id, submission_uuid
UNION ALL
SELECT 'submission_form', form_id, form_id, count(*)
FROM submissions ANTI JOIN (FROM registered_forms WHERE active) USING (form_id)
GROUP BY form_id
UNION ALL
SELECT 'submission_frame', form_id, respondent_id, count(*)
FROM submissions ANTI JOIN respondent_locations USING (form_id, respondent_id)
WHERE respondent_id IS NOT NULL
GROUP BY form_id, respondent_id
