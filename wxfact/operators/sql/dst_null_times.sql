-- Readable local times that a clock change skips or repeats in the station's zone,
-- counted per station and local date.
WITH walls AS (
    SELECT f.station_id, s.tz_name,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?')
                THEN try_strptime(replace(t, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS wall
    FROM (SELECT *, trim(date_time_lst, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM obs_rows) r
    LEFT JOIN obs_files f ON f.file_id = r.file_id
    LEFT JOIN stations s ON s.station_id = f.station_id
), zoned AS (
    SELECT *, timezone(tz_name, wall) AS u FROM walls WHERE wall IS NOT NULL AND tz_name IS NOT NULL
)
SELECT station_id::BIGINT AS station_id, CAST(wall AS DATE) AS local_date, count(*)::BIGINT AS rows
FROM zoned
WHERE NOT (timezone(tz_name, u) = wall
           AND timezone(tz_name, u - INTERVAL 1 HOUR) <> wall
           AND timezone(tz_name, u + INTERVAL 1 HOUR) <> wall
           AND timezone(tz_name, u - INTERVAL 30 MINUTE) <> wall
           AND timezone(tz_name, u + INTERVAL 30 MINUTE) <> wall)
GROUP BY 1, 2
