-- uses: pull_outcomes
SELECT
    batch_id, form_id, started_at, position::INTEGER AS position, element,
    CASE WHEN json_type(element, '$.KEY') = 'VARCHAR' THEN element ->> '$.KEY' END AS submission_uuid
FROM (
    SELECT *, unnest(elements) AS element, unnest(range(len(elements))) AS position
    FROM (
        SELECT batch_id, form_id, started_at, json_extract(document, '$[*]') AS elements
        FROM pull_outcomes
        WHERE outcome = 'accepted'
    )
)
