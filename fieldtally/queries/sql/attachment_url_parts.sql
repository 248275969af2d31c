SELECT
    form_id, submission_uuid,
    regexp_extract(replace(rest, 'android-app://', ''), '^[^/?]*') AS host,
    CASE
        WHEN contains(rest, '/') THEN regexp_extract(rest, '/([^?]*)', 1)
        WHEN contains(rest, '?') THEN ''
        ELSE rest
    END AS path,
    nullif(regexp_extract(photo_url, '(?s)size=(.*?)(&|size=|$)', 1), '') AS size_param
FROM (SELECT *, regexp_replace(photo_url, 'https?://', '', 'g') AS rest FROM submissions WHERE photo_url <> '')
