WITH secret AS (
    SELECT text, [CASE WHEN i <= length(text) THEN ascii(text[i]) ELSE 0 END FOR i IN range(1, 65)] AS block
    FROM (SELECT 'field-demo-secret' AS text)
),
requests AS (
    SELECT DISTINCT
        p.*,
        CASE WHEN json_valid(try(decode(body))) THEN try(decode(body)) END AS document,
        CASE
            WHEN signature <> '' THEN signature = sha256(
                unhex(array_to_string([printf('%02x', xor(b, 92)) FOR b IN block], ''))
                || unhex(sha256(unhex(array_to_string([printf('%02x', xor(b, 54)) FOR b IN block], '')) || body))
            )
            ELSE token IS NOT DISTINCT FROM text
        END AS authentic
    FROM push_requests p, secret
)
SELECT
    r.*,
    f.client_schema,
    CASE
        WHEN NOT authentic THEN 'unauthorized'
        WHEN f.active IS NOT TRUE OR NOT regexp_full_match(r.form_id, '[A-Za-z0-9_-]+') THEN 'unknown_form'
        WHEN document IS NULL THEN 'malformed'
        WHEN json_type(document) = 'OBJECT' AND json_type(document, '$.KEY') IS DISTINCT FROM 'VARCHAR'
            THEN 'missing_key'
        WHEN json_type(document) = 'ARRAY' AND json_type(document, '$[0].KEY') IS DISTINCT FROM 'VARCHAR'
            THEN 'missing_key'
        ELSE 'accepted'
    END AS outcome
FROM requests r
LEFT JOIN registered_forms f USING (form_id)
