-- uses: dated_pull_records
SELECT
    form_id,
    coalesce(times[1], times[2], times[3])::DATE AS submission_date,
    count(*) AS total_submissions,
    count(*) FILTER (review_status = 'approved') AS approved_submissions,
    count(*) FILTER (review_status = 'rejected') AS rejected_submissions,
    total_submissions - approved_submissions - rejected_submissions AS pending_or_unknown_submissions
FROM (
    FROM dated_pull_records
    QUALIFY row_number() OVER (
        PARTITION BY form_id, submission_uuid ORDER BY started_at DESC, batch_id DESC, position DESC
    ) = 1
)
WHERE submission_date IS NOT NULL
GROUP BY form_id, submission_date
