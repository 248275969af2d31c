-- uses: push_outcomes
SELECT request_id, form_id, received_at, position, element, element ->> '$.KEY' AS submission_uuid
FROM (
    SELECT *, unnest(elements) AS element, unnest(range(len(elements))) AS position
    FROM (
        SELECT
            request_id, form_id, received_at,
            if(json_type(document) = 'ARRAY', json_extract(document, '$[*]'), [document::JSON]) AS elements
        FROM push_outcomes
        WHERE outcome = 'accepted'
    )
)
WHERE json_type(element, '$.KEY') = 'VARCHAR'
