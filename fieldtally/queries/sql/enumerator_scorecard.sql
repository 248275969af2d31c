-- uses: typed_submissions
SELECT
    s.form_id, f.client_schema, enumerator AS enumerator_id,
    count(DISTINCT s.submission_uuid) AS total_submissions,
    count(q.flag_id) AS total_flags,
    count(*) FILTER (severity = 'critical') AS critical_flags,
    count(*) FILTER (severity = 'high') AS high_flags,
    count(*) FILTER (severity = 'medium') AS medium_flags,
    greatest(100 - 10 * critical_flags - 5 * high_flags - 2 * medium_flags, 0)::DOUBLE AS quality_score,
    (20000 * total_flags + total_submissions) // (2 * total_submissions) / 1e4 AS flag_rate,
    rank() OVER (PARTITION BY s.form_id ORDER BY quality_score DESC) AS rank_in_form
FROM typed_submissions s
JOIN registered_forms f ON f.form_id = s.form_id AND f.active
LEFT JOIN qc_flags q
    ON q.form_id = s.form_id AND q.client_schema = f.client_schema AND q.submission_uuid = s.submission_uuid
WHERE enumerator IS NOT NULL
GROUP BY s.form_id, f.client_schema, enumerator
