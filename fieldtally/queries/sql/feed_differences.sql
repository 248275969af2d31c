-- uses: feed_records
SELECT form_id, submission_uuid, element ->> '$.review_status' AS review_status, min(source) AS only_in
FROM feed_records
GROUP BY ALL
HAVING count(DISTINCT source) = 1
