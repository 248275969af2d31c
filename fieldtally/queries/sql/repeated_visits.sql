SELECT form_id, respondent_id, household_id, count(*) AS visit_count FROM submissions GROUP BY ALL HAVING count(*) > 1
