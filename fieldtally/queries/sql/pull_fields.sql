-- uses: pull_elements
SELECT * EXCLUDE (element), unnest(json_keys(element)) AS field, unnest(json_extract(element, '$.*')) AS value
FROM pull_elements
WHERE json_type(element) = 'OBJECT'
