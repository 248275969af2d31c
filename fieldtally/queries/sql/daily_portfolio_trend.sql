-- uses: project_daily_submissions
SELECT
    submission_date,
    coalesce(sum(COLUMNS('(total|approved|rejected)_submissions')), 0)::BIGINT AS "\0",
    submission_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31' AS in_period
FROM (
    FROM project_daily_submissions
    UNION ALL BY NAME
    SELECT unnest(range(DATE '2026-01-01', DATE '2026-04-01', INTERVAL 1 DAY))::DATE AS submission_date
)
GROUP BY submission_date
