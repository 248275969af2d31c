-- uses: harmonized_submissions, placeholders
SELECT
    form_id, client_schema, state_name, respondent,
    count(*) AS submission_count,
    count(*) - 1 AS duplicate_count,
    string_agg(DISTINCT interviewer, '; ' ORDER BY interviewer) AS enumerator_names,
    count(DISTINCT interviewer) AS enumerator_count
FROM harmonized_submissions
WHERE respondent NOT IN (FROM placeholders)
GROUP BY ALL
HAVING count(*) > 1
