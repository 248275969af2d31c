-- uses: harmonized_submissions
SELECT
    form_id, client_schema, state_name,
    count(*) AS total_submissions,
    count(*) FILTER (review_status = 'approved') AS approved_submissions,
    count(*) FILTER (review_status = 'rejected') AS rejected_submissions,
    (20000 * approved_submissions + total_submissions) // (2 * total_submissions) / 1e2 AS approval_rate_pct,
    rank() OVER (PARTITION BY form_id ORDER BY total_submissions DESC) AS rank_by_volume,
    CASE
        WHEN approval_rate_pct >= 90 THEN 'excellent'
        WHEN approval_rate_pct >= 75 THEN 'good'
        WHEN approval_rate_pct >= 60 THEN 'watch'
        ELSE 'needs_review'
    END AS approval_band
FROM harmonized_submissions
GROUP BY form_id, client_schema, state_name
