-- uses: quota_vs_achievement, regional_performance
SELECT
    state_name,
    regexp_replace(trim(state_name, ' '), '[[:space:]]+', ' ', 'g') AS tidy_name,
    lower(tidy_name) AS state_key
FROM (SELECT state_name FROM quota_vs_achievement UNION SELECT state_name FROM regional_performance)
