-- uses: quota_vs_achievement
-- Every project and state name that the star schema shows, with its title case.
SELECT
    text,
    coalesce(array_to_string([
        if(i > 1 AND regexp_matches(text[i - 1], '[\pL\pN]'), lower(text[i]), upper(text[i]))
        FOR i IN range(1, length(text) + 1)
    ], ''), '') AS title
FROM (
    SELECT replace(form_id, '_', ' ') AS text
    FROM (
        SELECT form_id FROM registered_forms UNION SELECT form_id FROM state_quotas UNION SELECT form_id FROM qc_flags
    )
    UNION
    SELECT regexp_replace(trim(unnest([state_name, reported_state]), ' '), '[[:space:]]+', ' ', 'g')
    FROM quota_vs_achievement
)
