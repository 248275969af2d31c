-- uses: typed_submissions
SELECT
    form_id, submission_uuid, review_status,
    CASE WHEN lower(review_status) IN ('approved', 'rejected') THEN lower(review_status) END AS review_status_clean,
    lower(review_status) = 'approved' AS is_approved,
    lower(review_status) = 'rejected' AS is_rejected,
    updated_at,
    deviceid AS device_id,
    submissiondate_time AS submitted_at,
    completiondate_time AS completed_at,
    starttime_time AS started_at,
    endtime_time AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS survey_duration_minutes
FROM typed_submissions
