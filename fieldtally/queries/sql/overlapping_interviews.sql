-- uses: typed_submissions
SELECT
    form_id, submission_uuid,
    trim(deviceid, ' ') AS device_id,
    starttime_time AS started_at,
    endtime_time AS ended_at,
    lead(started_at) OVER device AS next_started_at,
    CASE
        WHEN (started_at < ended_at) IS NOT TRUE THEN 'bad_range'
        WHEN lead(form_id) OVER device IS NOT NULL AND next_started_at IS NULL THEN 'next_unknown'
        WHEN ended_at > next_started_at THEN 'overlap'
    END AS problem
FROM typed_submissions
WHERE device_id <> ''
WINDOW device AS (PARTITION BY device_id ORDER BY started_at NULLS LAST, ended_at NULLS LAST, form_id, submission_uuid)
QUALIFY problem IS NOT NULL
