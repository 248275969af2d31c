-- uses: pull_fields
WITH counts AS (
    SELECT
        form_id, field,
        count(*) AS record_count,
        count(*) FILTER ((value ->> '$') IS NULL) AS null_count,
        count(*) FILTER (json_type(value) = 'ARRAY') AS array_count,
        count(*) FILTER (
            json_type(value) = 'VARCHAR' AND contains(trim(value ->> '$', ' '), ' ') AND field NOT IN (
                'KEY', 'SubmissionDate', 'starttime', 'endtime', 'deviceid', 'subscriberid', 'simid',
                'devicephonenum', 'username', 'caseid'
            )
        ) AS multi_select_count,
        list_sort(list_distinct(flatten(flatten(list([json_keys(item) FOR item IN json_extract(value, '$[*]')])))))
            AS child_columns
    FROM pull_fields
    WHERE submission_uuid IS NOT NULL
    GROUP BY form_id, field
)
SELECT
    form_id, field,
    CASE WHEN array_count > 0 THEN 'repeat_group' WHEN multi_select_count > 0 THEN 'multi_select' ELSE 'scalar' END
        AS kind,
    * EXCLUDE (form_id, field),
    bool_or(field IN ('SubmissionDate', 'submissiondate', 'submission_date')) OVER form AS form_has_date,
    bool_or(field = 'review_status') OVER form AS form_has_status
FROM counts
WINDOW form AS (PARTITION BY form_id)
