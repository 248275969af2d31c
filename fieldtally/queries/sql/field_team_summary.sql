-- uses: enumerator_scorecard
SELECT
    if(grouping(form_id) = 0, 'project', 'all') AS grain,
    coalesce(form_id, '') AS member,
    count(DISTINCT enumerator_id) AS enumerators,
    sum(total_submissions)::BIGINT AS total_submissions,
    sum(total_flags)::BIGINT AS total_flags,
    (200 * sum(quality_score::BIGINT) + count(*)) // (2 * count(*)) / 1e2 AS avg_quality_score,
    (2 * sum((flag_rate * 10000)::BIGINT) + count(*)) // (2 * count(*)) / 1e4 AS avg_flag_rate
FROM enumerator_scorecard
GROUP BY ROLLUP (form_id)
HAVING count(*) > 0
