-- uses: pull_elements
SELECT
    *,
    lower(nullif(trim(element ->> '$.review_status', ' '), '')) AS review_status,
    [
        CASE
            WHEN regexp_full_match(trim(t, ' '), '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_cast(trim(t, ' ') AS TIMESTAMPTZ)
            ELSE try_strptime(trim(t, ' '), ['%b %d, %Y %I:%M:%S %p', '%b %d, %Y'])::TIMESTAMPTZ
        END
        FOR t IN json_extract_string(element, ['$.SubmissionDate', '$.submission_date', '$.starttime'])
    ] AS times
FROM pull_elements
WHERE submission_uuid IS NOT NULL
