-- uses: typed_submissions
WITH stops AS (
    SELECT
        form_id, enumerator AS enumerator_id, starttime_time::DATE AS work_day,
        radians(latitude_number) AS lat, radians(longitude_number) AS lon,
        lag(lat) OVER route AS from_lat, lag(lon) OVER route AS from_lon
    FROM typed_submissions
    WHERE enumerator IS NOT NULL AND starttime_time IS NOT NULL
        AND latitude_number BETWEEN -90 AND 90 AND longitude_number BETWEEN -180 AND 180
    WINDOW route AS (PARTITION BY form_id, enumerator, work_day ORDER BY starttime_time, submission_uuid)
)
SELECT
    form_id, enumerator_id, work_day,
    count(*) AS stops, coalesce(sum(km), 0) AS total_km, coalesce(max(km), 0) AS longest_leg_km
FROM (
    SELECT *, 2 * 3961 * 1.60934 * asin(sqrt(
        pow(sin((lat - from_lat) / 2), 2) + cos(lat) * cos(from_lat) * pow(sin((lon - from_lon) / 2), 2)
    )) AS km
    FROM stops
)
GROUP BY ALL
