-- uses: feed_records
WITH counts AS (
    SELECT
        grouping(review_status) = 1 AS whole_form, form_id, review_status,
        count(*) FILTER (source = 'push') AS pushed,
        count(*) FILTER (source = 'pull') AS pulled
    FROM (SELECT *, element ->> '$.review_status' AS review_status FROM feed_records)
    GROUP BY form_id, ROLLUP (review_status)
)
SELECT if(whole_form, 'record_count', 'status_count') AS test_name, * EXCLUDE (whole_form)
FROM counts
WHERE pushed <> pulled
