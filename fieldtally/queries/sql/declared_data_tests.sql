SELECT 'status_not_null' AS test_name, form_id, '' AS value, count(*) AS failing_rows
FROM submissions WHERE review_status IS NULL GROUP BY form_id
UNION ALL
SELECT 'flag_time_not_null', form_id, '', count(*) FROM qc_flags WHERE flagged_at IS NULL GROUP BY form_id
UNION ALL
SELECT 'status_accepted', form_id, review_status, count(*)
FROM submissions
WHERE review_status NOT IN ('approved', 'rejected', 'unknown', 'APPROVED', 'REJECTED', 'UNKNOWN')
GROUP BY form_id, review_status
UNION ALL
SELECT 'uuid_unique', '', submission_uuid, count(*) FROM submissions GROUP BY submission_uuid HAVING count(*) > 1
