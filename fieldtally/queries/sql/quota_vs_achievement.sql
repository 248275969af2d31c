-- uses: harmonized_submissions
WITH states AS (
    SELECT
        form_id, client_schema, state_name,
        count(*) AS total,
        count(*) FILTER (review_status = 'approved') AS approved,
        count(*) FILTER (review_status = 'rejected') AS rejected,
        min(submission_date) AS first_submission_date,
        max(submission_date) AS latest_submission_date
    FROM harmonized_submissions
    GROUP BY ALL
)
SELECT
    coalesce(q.form_id, s.form_id) AS form_id,
    coalesce(q.client_schema, s.client_schema) AS client_schema,
    coalesce(q.state_name, s.state_name) AS state_name,
    coalesce(q.wave_name, 'default') AS wave_name,
    s.state_name AS reported_state,
    q.quota_target::BIGINT AS quota_target,
    coalesce(total, 0) AS achieved_submissions,
    coalesce(approved, 0) AS approved_submissions,
    coalesce(rejected, 0) AS rejected_submissions,
    coalesce(total - approved - rejected, 0) AS pending_or_unknown_submissions,
    (20000 * achieved_submissions + q.quota_target) // (2::BIGINT * nullif(q.quota_target, 0)) / 1e2
        AS achievement_rate_pct,
    if(q.quota_target IS NULL, NULL, greatest(q.quota_target - achieved_submissions, 0)) AS remaining_to_quota,
    CASE
        WHEN q.quota_target IS NULL THEN 'no_quota'
        WHEN total IS NULL THEN 'not_started'
        WHEN total >= q.quota_target THEN 'met'
        WHEN total >= 0.8 * q.quota_target THEN 'on_track'
        ELSE 'behind'
    END AS quota_status,
    q.form_id IS NOT NULL AS has_quota,
    s.form_id IS NOT NULL AS has_achievement,
    first_submission_date, latest_submission_date,
    nullif(notes, '') AS quota_notes
FROM (FROM state_quotas WHERE active) q
FULL JOIN states s
    ON s.form_id = q.form_id AND s.client_schema = q.client_schema
    AND lower(trim(s.state_name, ' ')) = lower(trim(q.state_name, ' '))
