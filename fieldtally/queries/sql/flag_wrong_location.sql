-- uses: typed_submissions
SELECT
    s.form_id, submission_uuid, l.respondent_id, location_name,
    round(2 * 6371000 * asin(sqrt(
        pow(sin(radians(expected_lat - latitude_number) / 2), 2)
        + cos(radians(latitude_number)) * cos(radians(expected_lat))
        * pow(sin(radians(expected_lon - longitude_number) / 2), 2)
    )), 1) AS distance_metres,
    tolerance_metres
FROM typed_submissions s
JOIN registered_forms f USING (form_id)
JOIN respondent_locations l
    ON l.form_id = s.form_id AND l.client_schema = f.client_schema AND l.respondent_id = s.frame_id
WHERE distance_metres > tolerance_metres
