-- uses: harmonized_submissions, placeholders
SELECT
    CASE grouping(form_id, client_schema) WHEN 1 THEN 'project' WHEN 2 THEN 'client' ELSE 'all' END AS grain,
    coalesce(form_id, client_schema, '') AS member,
    count(*) AS interviews,
    count(DISTINCT respondent) AS respondents
FROM harmonized_submissions
WHERE respondent NOT IN (FROM placeholders)
GROUP BY GROUPING SETS (form_id, client_schema, ())
HAVING count(*) > 0
