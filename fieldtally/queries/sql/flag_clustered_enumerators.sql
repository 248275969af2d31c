-- uses: typed_submissions
WITH spreads AS (
    SELECT
        form_id, enumerator,
        count(*) AS located_count,
        sum((latitude_number * 1000000000)::HUGEINT) AS lat_nanos,
        sum((longitude_number * 1000000000)::HUGEINT) AS lon_nanos,
        stddev_samp(latitude_number) * 111320 AS lat_spread,
        stddev_samp(longitude_number) * 111320 * cos(radians(avg(latitude_number))) AS lon_spread
    FROM typed_submissions
    WHERE latitude_number IS NOT NULL AND longitude_number IS NOT NULL
    GROUP BY ALL
)
SELECT
    form_id, submission_uuid, enumerator AS enumerator_id, located_count,
    sign(lat_nanos) * ((abs(lat_nanos) + 500 * located_count) // (1000 * located_count)) / 1e6 AS centre_lat,
    sign(lon_nanos) * ((abs(lon_nanos) + 500 * located_count) // (1000 * located_count)) / 1e6 AS centre_lon,
    round(lat_spread, 1) AS lat_spread_m,
    round(lon_spread, 1) AS lon_spread_m
FROM typed_submissions
JOIN spreads USING (form_id, enumerator)
WHERE located_count >= 5 AND lat_spread < 50 AND lon_spread < 50
