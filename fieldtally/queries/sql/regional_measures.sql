-- uses: fact_regional_performance
SELECT
    CASE grouping(form_id, state_key) WHEN 1 THEN 'project' WHEN 2 THEN 'state' ELSE 'all' END AS grain,
    coalesce(form_id, state_key, '') AS member,
    count(DISTINCT state_name) AS states_with_submissions,
    avg(approval_rate_pct) / 100 AS avg_state_approval_rate,
    count(*) FILTER (approval_rate_pct < 75) AS states_needing_review
FROM fact_regional_performance
GROUP BY GROUPING SETS (form_id, state_key, ())
HAVING count(*) > 0
