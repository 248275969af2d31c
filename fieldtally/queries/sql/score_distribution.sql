-- uses: enumerator_scorecard
SELECT form_id, quality_score::INTEGER // 20 + 1 AS score_bucket, count(*) AS enumerators
FROM enumerator_scorecard
GROUP BY ALL
