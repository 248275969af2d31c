-- uses: project_daily_submissions
SELECT
    CASE grouping(form_id, client_schema) WHEN 1 THEN 'project' WHEN 2 THEN 'client' ELSE 'all' END AS grain,
    coalesce(form_id, client_schema, '') AS member,
    sum(COLUMNS('(total|approved|rejected)_submissions'))::BIGINT AS "\0"
FROM project_daily_submissions
GROUP BY GROUPING SETS (form_id, client_schema, ())
HAVING count(*) > 0
