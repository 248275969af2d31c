-- uses: enumerator_scorecard, dim_enumerator, project_names
SELECT
    s.form_id, p.project_name, enumerator_id,
    coalesce(nullif(d.enumerator_name, 'Unknown'), 'Unknown Enumerator') AS enumerator_name,
    total_submissions, total_flags, quality_score, flag_rate, rank_in_form,
    CASE
        WHEN quality_score >= 90 THEN 'excellent'
        WHEN quality_score >= 75 THEN 'good'
        WHEN quality_score >= 60 THEN 'watch'
        ELSE 'needs_review'
    END AS quality_band
FROM enumerator_scorecard s
JOIN project_names p ON p.form_id = s.form_id
LEFT JOIN dim_enumerator d ON d.form_id = s.form_id AND d.enumerator_key = s.enumerator_id
