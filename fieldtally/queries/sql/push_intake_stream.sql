-- uses: push_outcomes, push_records
SELECT
    request_id, form_id,
    CASE WHEN outcome NOT IN ('unauthorized', 'unknown_form') THEN client_schema END AS client_schema,
    outcome,
    CASE outcome WHEN 'accepted' THEN 202 WHEN 'unauthorized' THEN 401 WHEN 'missing_key' THEN 422 ELSE 400 END
        AS http_status,
    (SELECT count(*) FROM push_records r WHERE r.request_id = o.request_id) AS record_count
FROM push_outcomes o
