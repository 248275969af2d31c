-- uses: fact_state_quota
SELECT
    * EXCLUDE (statuses),
    achieved_submissions / nullif(total_quota, 0) AS achievement_rate,
    approved_submissions / nullif(achieved_submissions, 0) AS approval_rate,
    concat(
        printf('%.1f%%', (2000 * achieved_submissions + total_quota) // (2 * nullif(total_quota, 0)) / 1e1),
        ' of quota achieved'
    ) AS completion_label,
    if(len(statuses) = 1, list_position(['behind', 'not_started', 'on_track', 'met', 'no_quota'], statuses[1]), 9)
        AS quota_status_sort
FROM (
    SELECT
        CASE grouping(form_id, state_key) WHEN 1 THEN 'project' WHEN 2 THEN 'state' ELSE 'all' END AS grain,
        coalesce(form_id, state_key, '') AS member,
        sum(quota_target)::BIGINT AS total_quota,
        sum(COLUMNS('.*_submissions$|remaining_to_quota'))::BIGINT AS "\0",
        count(*) FILTER (q.achieved_submissions < quota_target) AS states_behind_quota,
        list(DISTINCT quota_status) AS statuses
    FROM fact_state_quota q
    GROUP BY GROUPING SETS (form_id, state_key, ())
    HAVING count(*) > 0
)
