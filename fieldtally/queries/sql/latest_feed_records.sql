-- uses: feed_records
SELECT
    form_id, submission_uuid, source, source_id, arrived_at,
    element ->> '$.review_status' AS review_status,
    count(*) OVER (PARTITION BY form_id, submission_uuid) AS deliveries
FROM feed_records
QUALIFY row_number() OVER (
    PARTITION BY form_id, submission_uuid ORDER BY arrived_at DESC, source = 'push' DESC, source_id DESC, position DESC
) = 1
