-- uses: fact_duplicates
SELECT
    CASE grouping(form_id, state_key) WHEN 1 THEN 'project' WHEN 2 THEN 'state' ELSE 'all' END AS grain,
    coalesce(form_id, state_key, '') AS member,
    sum(duplicate_count)::BIGINT AS duplicate_count,
    count(DISTINCT respondent_reference) AS duplicated_respondents,
    count(*) FILTER (duplicate_severity = 'critical') AS critical_groups,
    count(DISTINCT enumerator_names) AS enumerators_with_duplicates
FROM fact_duplicates
GROUP BY GROUPING SETS (form_id, state_key, ())
HAVING count(*) > 0
