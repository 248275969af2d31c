-- uses: flag_duplicate_phones, flag_speeders, flag_out_of_region, flag_wrong_location, flag_clustered_enumerators
-- uses: flag_outliers, flag_rejections
WITH findings (form_id, submission_uuid, flag_type, field, severity, flag_count) AS (
    SELECT form_id, submission_uuid, 'duplicate_phone', '', 'critical', match_count FROM flag_duplicate_phones
    UNION ALL
    SELECT form_id, submission_uuid, 'speed_violation', '', 'high', 1 FROM flag_speeders
    UNION ALL
    SELECT form_id, submission_uuid, 'gps_out_of_region', '', 'high', 1 FROM flag_out_of_region
    UNION ALL
    SELECT form_id, submission_uuid, 'gps_wrong_field_location', '', 'critical', 1 FROM flag_wrong_location
    UNION ALL
    SELECT form_id, submission_uuid, 'gps_enumerator_clustering', '', 'critical', 1 FROM flag_clustered_enumerators
    UNION ALL
    SELECT form_id, submission_uuid, 'statistical_outlier', field, 'medium', 1 FROM flag_outliers
    UNION ALL
    SELECT form_id, submission_uuid, 'console_rejected', '', 'high', 1 FROM flag_rejections
)
SELECT form_id, client_schema, submission_uuid, flag_type, field, severity, flag_count
FROM findings n
JOIN registered_forms USING (form_id)
WHERE active AND NOT EXISTS (
    FROM qc_flags o
    WHERE o.submission_uuid = n.submission_uuid AND o.flag_type = n.flag_type
        AND (n.field = '' OR n.field = (o.detail ->> '$.field'))
)
