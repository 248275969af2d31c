-- uses: typed_submissions
WITH visits AS (SELECT form_id, frame_id, count(*) AS n FROM typed_submissions GROUP BY ALL),
frame AS (
    SELECT form_id, respondent_id, count(*) AS n
    FROM respondent_locations SEMI JOIN registered_forms USING (form_id, client_schema)
    GROUP BY ALL
),
forms AS (
    SELECT
        form_id,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM visits WHERE form_id = f.form_id) AS submission_rows,
        (SELECT coalesce(sum(n), 0)::BIGINT FROM frame WHERE form_id = f.form_id) AS frame_rows,
        (SELECT count(*) FROM (FROM visits EXCEPT FROM frame) WHERE form_id = f.form_id) AS only_in_submissions,
        (SELECT count(*) FROM (FROM frame EXCEPT FROM visits) WHERE form_id = f.form_id) AS only_in_frame
    FROM registered_forms f
)
SELECT
    form_id, submission_rows, frame_rows,
    abs(submission_rows - frame_rows) AS row_difference,
    CASE sign(submission_rows - frame_rows) WHEN -1 THEN 0 WHEN 0 THEN 1 ELSE row_difference END AS excess,
    only_in_submissions, only_in_frame
FROM forms
WHERE submission_rows + frame_rows > 0
