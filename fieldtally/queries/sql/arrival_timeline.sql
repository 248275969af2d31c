SELECT
    'pull' AS source, batch_id AS source_id, form_id, started_at AS arrived_at, http_status, strlen(body) AS size_bytes
FROM pull_batches
UNION ALL BY NAME
SELECT DISTINCT
    'push' AS source, request_id AS source_id, form_id, received_at AS arrived_at, octet_length(body) AS size_bytes
FROM push_requests
UNION ALL BY NAME
SELECT
    'file' AS source, file_id AS source_id, landed_at AS arrived_at, octet_length(content) AS size_bytes, folder,
    file_name
FROM landed_files
