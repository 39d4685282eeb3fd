-- Staged observations: one row per landed line, local standard time read in the
-- station's zone and converted to UTC; null when unreadable, skipped or repeated.
WITH lines AS (
    SELECT r.*, f.station_id AS file_station_id, s.tz_name,
           trim(r.date_time_lst, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t
    FROM obs_rows r
    LEFT JOIN obs_files f ON f.file_id = r.file_id
    LEFT JOIN stations s ON s.station_id = f.station_id
), walls AS (
    SELECT *,
           CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?')
                THEN try_strptime(replace(t, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END AS wall
    FROM lines
), zoned AS (
    SELECT *,
           CASE WHEN wall IS NOT NULL AND tz_name IS NOT NULL THEN timezone(tz_name, wall) END AS u
    FROM walls
), numbers AS (
    SELECT *,
           TRY_CAST(trim(latitude_y) AS DOUBLE) AS lat_v,
           TRY_CAST(trim(longitude_x) AS DOUBLE) AS lon_v,
           TRY_CAST(trim(temp_c) AS DOUBLE) AS temp_v,
           TRY_CAST(trim(wind_spd_kmh) AS DOUBLE) AS wind_v
    FROM zoned
)
SELECT
    file_station_id::BIGINT AS station_id,
    file_id::BIGINT AS file_id,
    CASE WHEN timezone(tz_name, u) = wall
          AND timezone(tz_name, u - INTERVAL 1 HOUR) <> wall
          AND timezone(tz_name, u + INTERVAL 1 HOUR) <> wall
          AND timezone(tz_name, u - INTERVAL 30 MINUTE) <> wall
          AND timezone(tz_name, u + INTERVAL 30 MINUTE) <> wall
         THEN timezone('UTC', u) END AS timestamp_utc,
    CASE WHEN isnan(lat_v) OR isinf(lat_v) THEN NULL ELSE lat_v END AS latitude,
    CASE WHEN isnan(lon_v) OR isinf(lon_v) THEN NULL ELSE lon_v END AS longitude,
    CASE WHEN isnan(temp_v) OR isinf(temp_v) THEN NULL ELSE temp_v END AS air_temp_c,
    CASE WHEN isnan(wind_v) OR isinf(wind_v) THEN NULL ELSE wind_v END AS wind_speed_kmh
FROM numbers
