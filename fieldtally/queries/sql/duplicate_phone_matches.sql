-- uses: phone_days
SELECT
    form_id, phone, submission_day, submission_uuid,
    enumerator AS enumerator_id,
    count(*) OVER (PARTITION BY form_id, phone, submission_day) - 1 AS match_count,
    greatest(count(enumerator) OVER (PARTITION BY form_id, phone, submission_day, enumerator) - 1, 0)
        AS same_enumerator_matches
FROM phone_days
WHERE is_real
QUALIFY match_count > 0
