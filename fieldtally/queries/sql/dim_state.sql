-- uses: state_keys, title_cases
SELECT
    state_key,
    min(title) AS state_name,
    state_key NOT IN ('unknown', 'no quota loaded', 'no quota or submissions yet') AS is_real_state
FROM state_keys
JOIN title_cases ON text = tidy_name
GROUP BY state_key
