-- uses: harmonized_submissions
SELECT
    form_id, client_schema, submission_date,
    count(*) AS total_submissions,
    count(*) FILTER (review_status = 'approved') AS approved_submissions,
    count(*) FILTER (review_status = 'rejected') AS rejected_submissions,
    count(*) FILTER (review_status NOT IN ('approved', 'rejected')) AS pending_or_unknown_submissions
FROM harmonized_submissions
WHERE submission_date IS NOT NULL
GROUP BY ALL
