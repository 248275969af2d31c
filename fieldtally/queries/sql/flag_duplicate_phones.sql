-- uses: phone_days
SELECT
    form_id, submission_uuid, phone, submission_day,
    count(*) OVER shared - 1 AS match_count,
    coalesce(nullif(min(submission_uuid) OVER shared, submission_uuid), nth_value(submission_uuid, 2) OVER shared)
        AS matched_uuid
FROM phone_days
WINDOW shared AS (
    PARTITION BY form_id, phone, submission_day ORDER BY submission_uuid
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY match_count > 0
