-- uses: typed_submissions, placeholders
WITH work AS (
    SELECT
        *,
        count(latitude) OVER form > 0 AS asks_point,
        count(coalesce(rpn, respondent_phone, phone)) OVER form > 0 AS asks_phone,
        lower(trim(CASE
            WHEN count(rpn) OVER form > 0 THEN rpn
            WHEN count(respondent_phone) OVER form > 0 THEN respondent_phone
            ELSE phone
        END, ' ')) AS number
    FROM typed_submissions
    WINDOW form AS (PARTITION BY form_id)
)
SELECT form_id, enumerator AS enumerator_id, unnest([habit FOR habit IN habits IF habit NOT NULL]) AS habit, interviews
FROM (
    SELECT form_id, enumerator, count(*) AS interviews, [
        CASE WHEN asks_point AND count(latitude_number) = 0 THEN 'never_located' END,
        CASE
            WHEN count(DISTINCT duration_seconds_number) = 1 AND count(duration_seconds_number) >= 5
            THEN 'same_duration'
        END,
        CASE WHEN asks_phone AND count(*) FILTER (is_real) < 0.9 * count(*) THEN 'few_phones' END
    ] AS habits
    FROM (SELECT *, number <> '' AND number NOT IN (FROM placeholders) AS is_real FROM work)
    WHERE enumerator IS NOT NULL
    GROUP BY form_id, enumerator, asks_point, asks_phone
    HAVING count(*) >= 5
)
