-- The submissions with their numbers as <column>_number and their times as <column>_time.
SELECT
    *,
    try_cast(nullif(regexp_extract(
        trim(COLUMNS('^(latitude|longitude|duration_seconds|income|amount_spent|household_size|age|.*_score)$'), ' '),
        '^[+-]?[0-9]{1,15}(\.[0-9]+)?$'
    ), '') AS DECIMAL(28, 12)) AS "\0_number",
    [
        CASE
            WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_cast(t AS TIMESTAMPTZ)
            ELSE try_strptime(t, ['%b %d, %Y %I:%M:%S %p', '%b %d, %Y'])::TIMESTAMPTZ
        END
        FOR t IN [trim(COLUMNS('^(submissiondate|completiondate|starttime|endtime|submission_date)$'), ' ')]
    ][1] AS "\0_time",
    CASE
        WHEN count(enumerator_id) OVER form > 0 THEN enumerator_id
        WHEN count(deviceid) OVER form > 0 THEN deviceid
        ELSE username
    END AS enumerator,
    CASE WHEN count(respondent_id) OVER form > 0 THEN respondent_id ELSE household_id END AS frame_id
FROM submissions
WINDOW form AS (PARTITION BY form_id)
