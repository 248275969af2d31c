-- uses: dated_pull_records
SELECT
    batch_id, position, form_id, submission_uuid,
    coalesce(times[1], times[2]) AS submitted_at,
    last_successful_sync - INTERVAL 10 MINUTE AS since,
    review_status
FROM dated_pull_records
LEFT JOIN sync_state USING (form_id)
WHERE coalesce(submitted_at >= since, true) AND review_status IN ('approved', 'rejected')
