-- uses: harmonized_submissions
SELECT
    form_id, client_schema, state_name, interviewer,
    count(*) AS total_submissions,
    count(*) FILTER (review_status = 'approved') AS approved_submissions,
    count(*) FILTER (review_status = 'rejected') AS rejected_submissions,
    count(*) FILTER (review_status NOT IN ('approved', 'rejected')) AS pending_or_unknown_submissions,
    count(*) FILTER (state_missing) AS missing_state_count,
    count(*) FILTER (interviewer_missing) AS missing_interviewer_count,
    min(submission_date) AS first_submission_date,
    max(submission_date) AS latest_submission_date
FROM harmonized_submissions
GROUP BY ALL
