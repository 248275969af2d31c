-- uses: pull_outcomes, pull_elements
WITH runs AS (
    SELECT
        form_id,
        max(started_at) FILTER (outcome = 'accepted') AS succeeded_at,
        last(outcome ORDER BY started_at, batch_id) AS last_outcome,
        max(started_at) AS attempted_at,
        count(*) AS runs,
        count(*) FILTER (outcome NOT IN ('accepted', 'empty')) AS failed_runs
    FROM pull_outcomes
    GROUP BY form_id
),
skipped AS (SELECT form_id, count(*) AS elements FROM pull_elements WHERE submission_uuid IS NULL GROUP BY form_id)
SELECT
    form_id,
    coalesce(succeeded_at, last_successful_sync) AS last_successful_sync,
    CASE
        WHEN last_outcome IS NULL THEN last_run_status
        WHEN last_outcome = 'accepted' THEN 'success'
        WHEN last_outcome = 'empty' THEN 'success_no_data'
        ELSE 'failed'
    END AS last_run_status,
    coalesce(attempted_at, updated_at) AS updated_at,
    coalesce(runs, 0) AS runs,
    coalesce(failed_runs, 0) AS failed_runs,
    coalesce(elements, 0) AS skipped_elements
FROM sync_state
FULL JOIN (FROM runs LEFT JOIN skipped USING (form_id)) USING (form_id)
