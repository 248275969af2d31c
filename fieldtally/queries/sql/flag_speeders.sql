-- uses: typed_submissions
SELECT form_id, submission_uuid, seconds::DOUBLE AS duration_seconds, threshold AS p10_threshold
FROM (
    SELECT
        *,
        duration_seconds_number AS seconds,
        round(quantile_cont(seconds::DOUBLE, 0.1) OVER (PARTITION BY form_id), 8) AS threshold
    FROM typed_submissions
)
WHERE seconds::DOUBLE < threshold
