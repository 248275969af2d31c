SELECT form_id, submission_uuid, field_name, value
FROM submissions
UNPIVOT INCLUDE NULLS (
    value FOR field_name IN (COLUMNS(* EXCLUDE (form_id, submission_uuid, review_status, updated_at)))
)
QUALIFY count(value) OVER (PARTITION BY form_id, field_name) > 0
