-- uses: regional_performance
SELECT
    form_id,
    coalesce(state_name, 'No submissions yet') AS state_name,
    coalesce(COLUMNS('.*_submissions$'), 0) AS "\0",
    approval_rate_pct,
    coalesce(rank_by_volume, 0) AS rank_by_volume,
    approval_band IS NULL AS is_placeholder
FROM registered_forms
LEFT JOIN regional_performance USING (form_id)
WHERE active
