-- uses: project_names
SELECT form_id, project_name, enumerator_key, enumerator_name, count(*) AS submission_count
FROM (
    SELECT
        form_id,
        coalesce(
            nullif(trim(enumerator_id, ' '), ''), nullif(trim(deviceid, ' '), ''), nullif(trim(username, ' '), ''),
            'Unknown'
        ) AS enumerator_key,
        coalesce(nullif(trim(int_name, ' '), ''), 'Unknown') AS enumerator_name
    FROM submissions SEMI JOIN (FROM registered_forms WHERE active) USING (form_id)
)
JOIN project_names USING (form_id)
GROUP BY form_id, project_name, enumerator_key, enumerator_name
QUALIFY row_number() OVER (
    PARTITION BY form_id, enumerator_key ORDER BY enumerator_name = 'Unknown', submission_count DESC, enumerator_name
) = 1
