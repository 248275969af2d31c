-- uses: pull_outcomes, push_outcomes
SELECT
    source, source_id, form_id, client_schema, reason, 'pending' AS status, received_at,
    count(*) OVER (PARTITION BY form_id) AS backlog
FROM (
    SELECT 'pull' AS source, batch_id AS source_id, form_id, outcome AS reason, started_at AS received_at
    FROM pull_outcomes
    WHERE outcome NOT IN ('accepted', 'empty')
    UNION ALL
    SELECT 'push', request_id, form_id, outcome, received_at
    FROM push_outcomes
    WHERE outcome IN ('malformed', 'missing_key')
)
LEFT JOIN registered_forms USING (form_id)
