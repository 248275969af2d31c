-- uses: typed_submissions
WITH timed AS (
    SELECT form_id, submission_uuid, duration_seconds_number::DOUBLE AS duration_seconds, updated_at::DATE AS day
    FROM typed_submissions
    WHERE duration_seconds_number IS NOT NULL AND updated_at IS NOT NULL
),
runs AS (
    SELECT DISTINCT
        form_id, day,
        round(quantile_cont(duration_seconds, 0.1) OVER (PARTITION BY form_id ORDER BY day), 8) AS threshold
    FROM timed
)
SELECT
    t.form_id, submission_uuid, duration_seconds,
    min(r.day) AS flagged_on,
    arg_min(threshold, r.day) AS p10_threshold,
    max(r.day) = (SELECT max(day) FROM runs WHERE runs.form_id = t.form_id) AS still_below
FROM timed t
JOIN runs r ON r.form_id = t.form_id AND r.day >= t.day AND duration_seconds < threshold
GROUP BY t.form_id, submission_uuid, duration_seconds
