-- uses: project_daily_submissions
SELECT form_id, unnest(['approved', 'rejected', 'pending/unknown']) AS status, unnest(counts)::BIGINT AS submissions
FROM (
    SELECT form_id, [
        coalesce(sum(approved_submissions), 0),
        coalesce(sum(rejected_submissions), 0),
        coalesce(sum(pending_or_unknown_submissions), 0)
    ] AS counts
    FROM registered_forms
    LEFT JOIN project_daily_submissions USING (form_id)
    WHERE active
    GROUP BY form_id
)
