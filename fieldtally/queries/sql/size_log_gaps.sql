SELECT
    entry_id, dataset, logged_on,
    lag(logged_on) OVER (PARTITION BY dataset ORDER BY logged_on, entry_id) AS previous_on,
    (logged_on - previous_on)::INTEGER AS step_days
FROM size_history
QUALIFY step_days <> 1
