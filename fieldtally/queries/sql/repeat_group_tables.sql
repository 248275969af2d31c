-- uses: pull_fields
SELECT
    form_id,
    regexp_replace(field, '[^A-Za-z0-9_]', '_', 'g') AS group_name,
    submission_uuid AS parent_uuid,
    place::INTEGER AS repeat_index,
    batch_id,
    list_sort([
        pair[1] || '=' || pair[2]
        FOR pair IN list_zip(json_keys(item), json_extract_string(item, '$.*')) IF pair[2] IS NOT NULL
    ]) AS answers
FROM (
    SELECT *, unnest(json_extract(value, '$[*]')) AS item, unnest(range(json_array_length(value)::BIGINT)) AS place
    FROM pull_fields
    WHERE submission_uuid IS NOT NULL AND json_type(value) = 'ARRAY'
)
WHERE json_type(item) = 'OBJECT'
QUALIFY row_number() OVER (
    PARTITION BY form_id, group_name, parent_uuid, place ORDER BY started_at, batch_id, position
) = 1
