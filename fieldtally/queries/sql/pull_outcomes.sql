SELECT
    *,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) <> 'ARRAY' THEN 'not_array'
        WHEN json_array_length(document) = 0 THEN 'empty'
        WHEN json_type(document, '$[0].KEY') = 'VARCHAR' THEN 'accepted'
        ELSE 'missing_key'
    END AS outcome
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM pull_batches)
