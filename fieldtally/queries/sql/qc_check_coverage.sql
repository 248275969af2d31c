WITH forms AS (
    SELECT
        f.form_id,
        count(latitude) > 0 AND count(longitude) > 0 AS located,
        [
            count(respondent_phone) > 0 AND count(submission_date) > 0,
            count(duration_seconds) > 0,
            located AND count(region) > 0,
            located AND count(coalesce(respondent_id, household_id)) > 0,
            located AND count(coalesce(enumerator_id, deviceid, username)) > 0,
            count(coalesce(income, amount_spent, household_size, age)) > 0,
            count(review_status) > 0
        ] AS has_columns,
        EXISTS (FROM respondent_locations l WHERE l.form_id = f.form_id AND l.client_schema = f.client_schema)
            AS has_frame
    FROM registered_forms f
    LEFT JOIN submissions s ON s.form_id = f.form_id
    WHERE active
    GROUP BY f.form_id, f.client_schema
)
SELECT
    form_id, flag_type,
    CASE
        WHEN NOT equipped THEN 'missing_columns'
        WHEN flag_type = 'gps_out_of_region' AND NOT EXISTS (FROM gps_boundaries) THEN 'missing_lookup'
        WHEN flag_type = 'gps_wrong_field_location' AND NOT has_frame THEN 'missing_lookup'
        ELSE 'runs'
    END AS status
FROM (
    SELECT *, unnest(has_columns) AS equipped, unnest([
        'duplicate_phone', 'speed_violation', 'gps_out_of_region', 'gps_wrong_field_location',
        'gps_enumerator_clustering', 'statistical_outlier', 'console_rejected'
    ]) AS flag_type
    FROM forms
)
