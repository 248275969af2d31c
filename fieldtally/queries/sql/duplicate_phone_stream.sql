-- uses: phone_days
SELECT
    form_id, phone, submission_day,
    count(*) AS submission_count,
    first(submission_uuid ORDER BY updated_at NULLS LAST, submission_uuid) AS first_uuid,
    list(updated_at ORDER BY updated_at NULLS LAST)[2] AS alerted_at
FROM phone_days
WHERE is_real
GROUP BY ALL
HAVING count(*) > 1
