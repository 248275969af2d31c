-- uses: enumerator_scorecard
SELECT
    (row_number() OVER (ORDER BY quality_score DESC, total_submissions DESC, form_id, enumerator_id))::INTEGER AS place,
    form_id, enumerator_id, total_submissions, total_flags, flag_rate, quality_score, rank_in_form
FROM enumerator_scorecard
QUALIFY place <= 25
