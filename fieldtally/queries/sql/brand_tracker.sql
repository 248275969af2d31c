-- uses: typed_submissions
SELECT
    form_id,
    submissiondate_time::DATE AS report_date,
    count(*) AS total_responses,
    count(*) FILTER (lower(review_status) = 'approved') AS approved_responses,
    (20000 * approved_responses + total_responses) // (2 * total_responses) / 1e2 AS approval_rate_pct,
    avg(awareness_score_number) AS avg_awareness_score,
    avg(preference_score_number) AS avg_preference_score
FROM typed_submissions
WHERE report_date IS NOT NULL
    AND form_id IN (SELECT form_id FROM submissions WHERE coalesce(awareness_score, preference_score) IS NOT NULL)
GROUP BY form_id, report_date
