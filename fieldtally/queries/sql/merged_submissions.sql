-- uses: feed_records
-- For each feed on its own and for both together, every submission after those records have been merged into the stored ones.
WITH cells AS (
    SELECT source, source_id, position, lower(field) AS name, value ->> '$' AS text
    FROM (
        SELECT *, unnest(json_keys(element)) AS field, unnest(json_extract(element, '$.*')) AS value FROM feed_records
    )
    WHERE json_type(value) IS DISTINCT FROM 'ARRAY'
        AND lower(field) NOT IN ('key', 'form_id', 'submission_uuid', 'updated_at')
),
batch_columns AS (
    SELECT source, source_id, name, bool_or(delivered) AS delivered
    FROM (
        SELECT source, source_id, name, true AS delivered FROM cells
        UNION ALL
        SELECT source, source_id, 'review_status', false FROM feed_records
    )
    GROUP BY ALL
),
assignments AS (
    SELECT
        unnest([source, 'both']) AS feed, form_id, submission_uuid, name, if(delivered, text, 'unknown') AS text,
        source, source_id, arrived_at, position
    FROM feed_records
    JOIN batch_columns USING (source, source_id)
    LEFT JOIN cells USING (source, source_id, position, name)
    UNION ALL
    SELECT unnest(['pull', 'push', 'both']), form_id, submission_uuid, name, text, NULL, NULL, updated_at, NULL
    FROM submissions
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(* EXCLUDE (form_id, submission_uuid, updated_at))))
),
surviving AS (
    SELECT *, count(DISTINCT source_id) OVER (PARTITION BY feed, form_id, submission_uuid) AS writes
    FROM assignments
    QUALIFY row_number() OVER (
        PARTITION BY feed, form_id, submission_uuid, name
        ORDER BY source_id IS NULL, arrived_at DESC, source DESC, source_id DESC, position DESC
    ) = 1
)
SELECT
    feed, form_id, submission_uuid,
    max(text) FILTER (name = 'review_status') AS review_status,
    max(arrived_at) FILTER (name = 'review_status') AS updated_at,
    coalesce(list_sort(list(name || '=' || text) FILTER (name <> 'review_status' AND text IS NOT NULL)), []) AS answers,
    max(writes) AS writes
FROM surviving
GROUP BY ALL
