-- uses: typed_submissions
SELECT form_id, submission_uuid, 'age_range' AS rule_name, age AS value
FROM typed_submissions WHERE age_number NOT BETWEEN 18 AND 99
UNION ALL
SELECT form_id, submission_uuid, 'household_size_range', household_size
FROM typed_submissions WHERE household_size_number NOT BETWEEN 1 AND 30
UNION ALL
SELECT form_id, submission_uuid, 'spend_within_income', amount_spent
FROM typed_submissions WHERE amount_spent_number > income_number
UNION ALL
SELECT form_id, submission_uuid, 'income_denied', income FROM submissions WHERE income IN ('-99', 'refused', 'n/a')
UNION ALL
SELECT form_id, submission_uuid, 'name_not_empty', int_name FROM submissions WHERE trim(int_name, ' ') = ''
