-- uses: response_facts
SELECT
    * EXCLUDE (micros, timed),
    (20000 * rejected_submissions + total_submissions) // (2 * total_submissions) / 1e2 AS rejection_rate_pct,
    sign(micros) * ((abs(micros) + 300000 * timed) // (600000 * nullif(timed, 0))) / 1e2 AS avg_duration_minutes
FROM (
    SELECT
        form_id,
        submitted_at::DATE AS submission_date,
        count(*) AS total_submissions,
        count(*) FILTER (is_approved) AS approved_submissions,
        count(*) FILTER (is_rejected) AS rejected_submissions,
        sum(epoch_us(ended_at) - epoch_us(started_at)) AS micros,
        count(survey_duration_minutes) AS timed
    FROM response_facts
    WHERE submitted_at IS NOT NULL
    GROUP BY ALL
)
