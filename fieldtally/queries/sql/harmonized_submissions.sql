-- uses: typed_submissions
WITH cleaned AS (
    SELECT
        form_id, submission_uuid,
        nullif(trim(
            COLUMNS('^(review_status|state|sta|reg|region|lga|ward|int_name|enumerator_id|deviceid|username)$'), ' '
        ), '') AS "\0",
        count(s.sta) OVER form > 0 AS has_code,
        CASE
            WHEN count(submissiondate) OVER form > 0 THEN submissiondate_time
            WHEN count(submission_date) OVER form > 0 THEN submission_date_time
            WHEN count(starttime) OVER form > 0 THEN if(starttime LIKE '%,%', NULL, starttime_time)
            WHEN count(endtime) OVER form > 0 THEN if(endtime LIKE '%,%', NULL, endtime_time)
            ELSE updated_at
        END::DATE AS day,
        CASE
            WHEN count(rpn) OVER form > 0 THEN rpn
            WHEN count(respondent_phone) OVER form > 0 THEN respondent_phone
            ELSE phone
        END AS number,
        CASE
            WHEN count(rn) OVER form > 0 THEN rn
            WHEN count(respondent_name) OVER form > 0 THEN respondent_name
            ELSE frame_id
        END AS name
    FROM typed_submissions s
    WINDOW form AS (PARTITION BY form_id)
)
SELECT
    form_id, client_schema, submission_uuid,
    day AS submission_date,
    coalesce(lower(review_status), 'unknown') AS review_status,
    CASE
        WHEN coded_states AND has_code THEN coalesce(
            (SELECT min(b.region) FROM gps_boundaries b WHERE b.state_code = ltrim(sta, '0')),
            sta, reg, state, region, 'Unknown'
        )
        ELSE coalesce(state, sta, reg, region, lga, ward, 'Unknown')
    END AS state_name,
    coalesce(int_name, enumerator_id, deviceid, username, 'Unknown') AS interviewer,
    coalesce(nullif(regexp_replace(number, '[^0-9]', '', 'g'), ''), lower(nullif(trim(name, ' '), ''))) AS respondent,
    coalesce(state, sta, reg, region, lga, ward) IS NULL AS state_missing,
    coalesce(int_name, enumerator_id, deviceid, username) IS NULL AS interviewer_missing
FROM cleaned
JOIN registered_forms USING (form_id)
WHERE active
