SELECT
    *,
    (sum(flag_count) OVER (series ORDER BY flag_date NULLS LAST, severity ROWS 6 PRECEDING))::BIGINT
        AS rolling_7d_count,
    CASE WHEN flag_date IS NOT NULL THEN
        sum(flag_count) OVER (series ORDER BY flag_date RANGE INTERVAL 6 DAY PRECEDING)
    END::BIGINT AS calendar_7d_count
FROM (
    SELECT
        form_id, client_schema, flag_type, severity,
        flagged_at::DATE AS flag_date,
        count(*) AS flag_count,
        count(DISTINCT submission_uuid) AS affected_submissions
    FROM qc_flags
    GROUP BY ALL
)
WINDOW series AS (PARTITION BY form_id, client_schema, flag_type)
