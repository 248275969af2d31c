-- uses: fact_enumerator_scorecard
SELECT
    CASE grouping(form_id, quality_band) WHEN 1 THEN 'project' WHEN 2 THEN 'band' ELSE 'all' END AS grain,
    coalesce(form_id, quality_band, '') AS member,
    count(DISTINCT enumerator_name) AS enumerator_count,
    count(*) FILTER (quality_score < 75) AS enumerators_needing_review,
    avg(quality_score) AS avg_quality_score,
    avg(flag_rate) AS avg_flag_rate
FROM fact_enumerator_scorecard
GROUP BY GROUPING SETS (form_id, quality_band, ())
HAVING count(*) > 0
