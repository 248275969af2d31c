-- uses: enumerator_scorecard
SELECT
    (row_number() OVER (ORDER BY critical_flags DESC, high_flags DESC, flag_rate DESC, form_id, enumerator_id))::INTEGER
        AS place,
    form_id, enumerator_id, total_submissions, total_flags, critical_flags, high_flags, flag_rate, quality_score,
    rank_in_form
FROM enumerator_scorecard
WHERE total_flags > 0
QUALIFY place <= 50
