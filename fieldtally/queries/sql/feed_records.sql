-- uses: pull_elements, push_records
SELECT 'pull' AS source, batch_id AS source_id, form_id, started_at AS arrived_at, position, element, submission_uuid
FROM pull_elements
WHERE submission_uuid IS NOT NULL
UNION ALL
SELECT 'push', * FROM push_records
