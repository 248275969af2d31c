-- uses: harmonized_submissions
SELECT
    form_id, interviewer,
    max(submission_date) AS latest_submission_date,
    (DATE '2026-04-01' - latest_submission_date)::INTEGER AS days_idle
FROM harmonized_submissions
GROUP BY form_id, interviewer
HAVING days_idle > 7
