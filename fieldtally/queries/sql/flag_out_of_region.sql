-- uses: typed_submissions
SELECT
    form_id, submission_uuid, region,
    latitude_number::DOUBLE AS latitude, longitude_number::DOUBLE AS longitude,
    min_lat::DOUBLE AS min_lat, max_lat::DOUBLE AS max_lat, min_lon::DOUBLE AS min_lon, max_lon::DOUBLE AS max_lon
FROM typed_submissions
JOIN gps_boundaries USING (region)
WHERE latitude_number IS NOT NULL AND longitude_number IS NOT NULL
    AND (latitude_number NOT BETWEEN min_lat AND max_lat OR longitude_number NOT BETWEEN min_lon AND max_lon)
