"""Result SQL (DuckDB dialect): an independent statement of what the main queries return.

The SQL reads the landing tables registered as views under their own names.
It is an independent statement of each query's result, used to cross-check
the Spark jobs; the jobs never run it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / name).read_text()


STAGED_OBSERVATIONS = _read("staged_observations.sql")
STAGED_SOLAR = _read("staged_solar.sql")
WEATHER_FACT = _read("weather_fact.sql")
DST_NULL_TIMES = _read("dst_null_times.sql")
HEADER_FIELDS = _read("header_checks.sql")

# Current observations: per location and hour, the row of the latest landing, then the
# largest file id, then the largest temperature and wind (nulls lowest).
CURRENT_OBSERVATIONS = """
SELECT latitude, longitude, timestamp_utc, station_id, file_id, air_temp_c, wind_speed_kmh,
       timezone('UTC', landed_at) AS landed_at
FROM (
    SELECT o.*, f.landed_at,
           row_number() OVER (PARTITION BY o.latitude, o.longitude, o.timestamp_utc
                              ORDER BY f.landed_at DESC, o.file_id DESC,
                                       o.air_temp_c DESC NULLS LAST, o.wind_speed_kmh DESC NULLS LAST) AS rn
    FROM staged_observations o JOIN obs_files f ON f.file_id = o.file_id
    WHERE o.latitude IS NOT NULL AND o.longitude IS NOT NULL AND o.timestamp_utc IS NOT NULL
) WHERE rn = 1
"""


def _with(body: str, *ctes: tuple[str, str]) -> str:
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes)
    return f"WITH {parts}\n{body}"


def over_staged_observations(body: str) -> str:
    return _with(body, ("staged_observations", STAGED_OBSERVATIONS))


def over_current(body: str) -> str:
    return _with(body, ("staged_observations", STAGED_OBSERVATIONS), ("current_observations", CURRENT_OBSERVATIONS))


def over_fact(body: str) -> str:
    return _with(
        body,
        ("staged_observations", STAGED_OBSERVATIONS),
        ("staged_solar", STAGED_SOLAR),
        ("weather_fact", WEATHER_FACT),
    )


def over_staged_solar(body: str) -> str:
    return _with(body, ("staged_solar", STAGED_SOLAR))


MEAN_TEMPERATURE_BASELINE = "SELECT avg(air_temp_c) AS baseline, count(air_temp_c) AS n_values FROM staged_observations"

DAILY_AVG_SOLAR_SCORE = (
    "SELECT CAST(timestamp_utc AS DATE) AS day, avg(solar_score) AS avg_solar_score FROM weather_fact GROUP BY 1"
)
DAILY_TOTAL_GHI = "SELECT CAST(timestamp_utc AS DATE) AS day, sum(ghi_wm2) AS total_ghi FROM weather_fact GROUP BY 1"
HOURLY_WIND_EVENTS = (
    "SELECT strftime(timestamp_utc, '%H') AS hour_of_day, sum(wind_flag_high)::BIGINT AS events "
    "FROM weather_fact GROUP BY 1"
)
PAIR_MOMENTS = """
SELECT count(*)::BIGINT AS n, sum(air_temp_c) AS sum_x, sum(ghi_wm2) AS sum_y,
       sum(air_temp_c * air_temp_c) AS sum_xx, sum(ghi_wm2 * ghi_wm2) AS sum_yy, sum(air_temp_c * ghi_wm2) AS sum_xy
FROM weather_fact WHERE air_temp_c IS NOT NULL AND ghi_wm2 IS NOT NULL
"""
DISTINCT_ANOMALY_ROWS = (
    "SELECT DISTINCT strftime(timestamp_utc, '%H') AS hour_of_day, temp_anomaly_c, ghi_wm2 FROM weather_fact"
)
BEST_SOLAR_DAY = f"""
SELECT day, avg_solar_score FROM ({DAILY_AVG_SOLAR_SCORE})
ORDER BY avg_solar_score DESC NULLS LAST, day LIMIT 1
"""
TOP_GHI_DAY = f"""
SELECT day, total_ghi FROM ({DAILY_TOTAL_GHI})
ORDER BY total_ghi DESC NULLS LAST, day LIMIT 1
"""
WINDIEST_HOUR = f"""
SELECT hour_of_day, events FROM ({HOURLY_WIND_EVENTS})
ORDER BY events DESC, hour_of_day LIMIT 1
"""
TEMPERATURE_GHI_CORRELATION = """
SELECT CASE WHEN count(*) >= 2 AND regr_sxx(ghi_wm2, air_temp_c) > 0 AND regr_syy(ghi_wm2, air_temp_c) > 0
            THEN regr_sxy(ghi_wm2, air_temp_c) / sqrt(regr_sxx(ghi_wm2, air_temp_c) * regr_syy(ghi_wm2, air_temp_c))
       END AS correlation
FROM weather_fact WHERE air_temp_c IS NOT NULL AND ghi_wm2 IS NOT NULL
"""
TOP_TEMPERATURE_ANOMALIES = f"""
SELECT row_number() OVER (ORDER BY abs(temp_anomaly_c) DESC NULLS LAST, hour_of_day ASC NULLS LAST,
                                   temp_anomaly_c ASC NULLS LAST, ghi_wm2 ASC NULLS LAST)::INTEGER AS rank,
       hour_of_day, temp_anomaly_c, ghi_wm2
FROM ({DISTINCT_ANOMALY_ROWS})
ORDER BY rank LIMIT 5
"""
LOCATION_MONTHLY_REPORT = """
SELECT latitude, longitude, strftime(timestamp_utc, '%Y-%m') AS month, count(*)::BIGINT AS rows,
       avg(solar_score) AS avg_solar_score, sum(ghi_wm2) AS total_ghi,
       sum(wind_flag_high)::BIGINT AS wind_events, avg(temp_anomaly_c) AS mean_anomaly
FROM weather_fact GROUP BY 1, 2, 3
"""

DAILY_REQUEST_MANIFEST = """
SELECT s.station_id::BIGINT AS station_id, d::DATE AS request_date,
       year(d)::INTEGER AS year, month(d)::INTEGER AS month, day(d)::INTEGER AS day,
       'LST' AS time_basis, 1 AS time_frame,
       s.station_id::VARCHAR || '_' || strftime(d, '%Y%m%d') || '.csv' AS file_name
FROM stations s, unnest(generate_series(DATE '2024-12-02', DATE '2024-12-31', INTERVAL 1 DAY)) AS g(d)
"""
RANGE_REQUEST_MANIFEST = """
SELECT point_id::BIGINT AS point_id, latitude, longitude, '20241202' AS start_key, '20241231' AS end_key,
       'ALLSKY_SFC_SW_DWN,ALLSKY_SFC_SW_DNI,ALLSKY_SFC_SW_DIFF,T2M,WS10M' AS parameters,
       'RE' AS community, 'JSON' AS format, 'UTC' AS time_standard,
       point_id::VARCHAR || '_20241202_20241231.json' AS file_name
FROM solar_points
"""
LATE_LANDINGS = """
SELECT file_id, station_id, request_date, timezone('UTC', landed_at) AS landed_at, days_late FROM (
    SELECT *, CAST(floor((epoch_us(landed_at) - (epoch_us(CAST(last_day(request_date) + 1 AS TIMESTAMP)) - 1))
                         / 86400000000.0) AS INTEGER) AS days_late,
           epoch_us(landed_at) - (epoch_us(CAST(last_day(request_date) + 1 AS TIMESTAMP)) - 1) AS late_us
    FROM obs_files
) WHERE late_us > 7 * 86400000000
"""
CHECK_DUPLICATE_KEYS = """
SELECT latitude, longitude, timestamp_utc, count(*)::BIGINT AS row_count
FROM staged_observations
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND timestamp_utc IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""
STATION_MONTH_COVERAGE = """
SELECT station_id, strftime(timestamp_utc, '%Y-%m') AS month, count(*)::BIGINT AS rows,
       count(DISTINCT timestamp_utc)::BIGINT AS hours_present,
       (24 * day(last_day(min(timestamp_utc))))::INTEGER AS hours_expected,
       count(DISTINCT timestamp_utc) / (24 * day(last_day(min(timestamp_utc))))::DOUBLE AS coverage
FROM staged_observations WHERE timestamp_utc IS NOT NULL GROUP BY 1, 2
"""
CHECK_HOURLY_CONTINUITY = """
SELECT station_id, timestamp_utc + INTERVAL 1 HOUR AS gap_start, next_ts - INTERVAL 1 HOUR AS gap_end,
       ((epoch_us(next_ts) - epoch_us(timestamp_utc)) // 3600000000 - 1)::BIGINT AS missing_hours
FROM (
    SELECT station_id, timestamp_utc, lead(timestamp_utc) OVER (PARTITION BY station_id ORDER BY timestamp_utc) AS next_ts
    FROM (SELECT DISTINCT station_id, timestamp_utc FROM staged_observations
          WHERE station_id IS NOT NULL AND timestamp_utc IS NOT NULL)
) WHERE next_ts IS NOT NULL AND epoch_us(next_ts) - epoch_us(timestamp_utc) > 3600000000
"""
STATION_DAILY_SUMMARY = """
SELECT station_id, CAST(timestamp_utc AS DATE) AS day, count(*)::BIGINT AS hours,
       min(air_temp_c) AS temp_min, max(air_temp_c) AS temp_max, avg(air_temp_c) AS temp_mean,
       max(wind_speed_kmh) AS wind_max, count(*) FILTER (WHERE wind_speed_kmh >= 50)::BIGINT AS high_wind_hours
FROM current_observations GROUP BY 1, 2
"""
HOURLY_TEMPERATURE_CLIMATOLOGY = """
SELECT station_id, strftime(timestamp_utc, '%H') AS hour_of_day, count(air_temp_c)::BIGINT AS n, avg(air_temp_c) AS mean_temp
FROM current_observations GROUP BY 1, 2
"""
STATION_TEMPERATURE_ANOMALY = """
SELECT o.station_id, o.timestamp_utc, o.air_temp_c, b.baseline, o.air_temp_c - b.baseline AS anomaly
FROM staged_observations o
JOIN (SELECT station_id, avg(air_temp_c) AS baseline FROM staged_observations GROUP BY 1) b
  ON b.station_id = o.station_id
WHERE o.air_temp_c IS NOT NULL AND o.timestamp_utc IS NOT NULL
"""
SOLAR_COMPLETENESS = """
SELECT point_id, parameter, hours, valid_hours, valid_hours / hours::DOUBLE AS valid_share
FROM (
    SELECT point_id, count(*)::BIGINT AS hours,
           count(*) FILTER (WHERE g)::BIGINT AS g, count(*) FILTER (WHERE d)::BIGINT AS d,
           count(*) FILTER (WHERE f)::BIGINT AS f
    FROM (
        SELECT point_id, timestamp_utc, bool_or(ghi_wm2 IS NOT NULL) AS g,
               bool_or(dni_wm2 IS NOT NULL) AS d, bool_or(dif_wm2 IS NOT NULL) AS f
        FROM staged_solar WHERE timestamp_utc IS NOT NULL GROUP BY 1, 2
    ) GROUP BY 1
) UNPIVOT (valid_hours FOR parameter IN (g AS 'ghi_wm2', d AS 'dni_wm2', f AS 'dif_wm2'))
"""

STAGED_OBSERVATIONS_WITH_LANDING = """
SELECT o.*, timezone('UTC', f.landed_at) AS landed_at
FROM staged_observations o JOIN obs_files f ON f.file_id = o.file_id
"""
STAGED_SOLAR_WITH_FETCH = """
SELECT s.*, timezone('UTC', d.fetched_at) AS fetched_at
FROM staged_solar s JOIN solar_docs d ON d.doc_id = s.doc_id
"""

LOCATION_TEMPERATURE_CORRELATION = """
SELECT latitude, longitude,
       count(*) FILTER (WHERE air_temp_c IS NOT NULL AND ghi_wm2 IS NOT NULL)::BIGINT AS n,
       CASE WHEN count(*) FILTER (WHERE air_temp_c IS NOT NULL AND ghi_wm2 IS NOT NULL) >= 2
             AND regr_sxx(ghi_wm2, air_temp_c) > 0 AND regr_syy(ghi_wm2, air_temp_c) > 0
            THEN regr_sxy(ghi_wm2, air_temp_c) / sqrt(regr_sxx(ghi_wm2, air_temp_c) * regr_syy(ghi_wm2, air_temp_c))
       END AS correlation
FROM weather_fact GROUP BY 1, 2
"""
WINDIEST_HOUR_BY_LOCATION = """
SELECT latitude, longitude, hour_of_day, events FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY events DESC, hour_of_day) AS rn
    FROM (SELECT latitude, longitude, strftime(timestamp_utc, '%H') AS hour_of_day, sum(wind_flag_high)::BIGINT AS events
          FROM weather_fact GROUP BY 1, 2, 3)
) WHERE rn = 1
"""
BEST_SOLAR_DAY_BY_LOCATION = """
SELECT latitude, longitude, day, avg_solar_score FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude ORDER BY avg_solar_score DESC NULLS LAST, day) AS rn
    FROM (SELECT latitude, longitude, CAST(timestamp_utc AS DATE) AS day, avg(solar_score) AS avg_solar_score
          FROM weather_fact GROUP BY 1, 2, 3)
) WHERE rn = 1
"""
GHI_TEMPERATURE_REGRESSION = """
SELECT latitude, longitude, count(*)::BIGINT AS n,
       regr_sxy(ghi_wm2, air_temp_c) / regr_sxx(ghi_wm2, air_temp_c) AS slope,
       avg(ghi_wm2) - regr_sxy(ghi_wm2, air_temp_c) / regr_sxx(ghi_wm2, air_temp_c) * avg(air_temp_c) AS intercept,
       CASE WHEN regr_syy(ghi_wm2, air_temp_c) > 0
            THEN regr_sxy(ghi_wm2, air_temp_c) * regr_sxy(ghi_wm2, air_temp_c)
                 / (regr_sxx(ghi_wm2, air_temp_c) * regr_syy(ghi_wm2, air_temp_c)) END AS r2
FROM weather_fact WHERE air_temp_c IS NOT NULL AND ghi_wm2 IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2 AND regr_sxx(ghi_wm2, air_temp_c) > 0
"""
OBSERVATION_REVISIONS = """
SELECT station_id, timestamp_utc, count(DISTINCT file_id)::BIGINT AS files,
       min(air_temp_c) AS temp_min, max(air_temp_c) AS temp_max,
       min(wind_speed_kmh) AS wind_min, max(wind_speed_kmh) AS wind_max,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM staged_with_landing WHERE station_id IS NOT NULL AND timestamp_utc IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT air_temp_c) > 1 OR count(DISTINCT wind_speed_kmh) > 1
"""
SOLAR_REVISIONS = """
SELECT point_id, timestamp_utc, count(DISTINCT doc_id)::BIGINT AS docs,
       min(ghi_wm2) AS ghi_min, max(ghi_wm2) AS ghi_max, min(dni_wm2) AS dni_min, max(dni_wm2) AS dni_max,
       max(fetched_at) AS last_fetched
FROM solar_with_fetch WHERE timestamp_utc IS NOT NULL
GROUP BY 1, 2
HAVING count(DISTINCT ghi_wm2) > 1 OR count(DISTINCT dni_wm2) > 1
"""
DAILY_SOLAR_ENERGY_BY_POINT = """
SELECT point_id, CAST(timestamp_utc AS DATE) AS day, count(*)::BIGINT AS hours,
       sum(ghi_wm2) / 1000 AS ghi_kwh_m2, sum(dni_wm2) / 1000 AS dni_kwh_m2, sum(dif_wm2) / 1000 AS dif_kwh_m2
FROM (
    SELECT *, row_number() OVER (PARTITION BY point_id, timestamp_utc ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM solar_with_fetch WHERE timestamp_utc IS NOT NULL
) WHERE rn = 1 GROUP BY 1, 2
"""
TOP_ANOMALY_STATIONS = """
SELECT row_number() OVER (ORDER BY max_abs_anomaly DESC, station_id)::INTEGER AS rank,
       station_id, max_abs_anomaly, signed_anomaly, at_utc
FROM (
    SELECT station_id, abs(anomaly) AS max_abs_anomaly, anomaly AS signed_anomaly, timestamp_utc AS at_utc,
           row_number() OVER (PARTITION BY station_id ORDER BY abs(anomaly) DESC, anomaly DESC, timestamp_utc) AS rn
    FROM (""" + STATION_TEMPERATURE_ANOMALY + """)
) WHERE rn = 1
ORDER BY rank LIMIT 10
"""
HIGH_WIND_EPISODES = """
SELECT station_id, min(timestamp_utc) AS start_utc, max(timestamp_utc) AS end_utc, count(*)::BIGINT AS hours,
       max(peak) AS peak_wind
FROM (
    SELECT *, epoch_us(timestamp_utc) - 3600000000 * row_number() OVER (PARTITION BY station_id ORDER BY timestamp_utc) AS island
    FROM (SELECT station_id, timestamp_utc, max(wind_speed_kmh) AS peak FROM current_observations
          WHERE wind_speed_kmh >= 50 GROUP BY 1, 2)
) GROUP BY station_id, island
"""
ROLLING_30DAY_TEMPERATURE_ANOMALY = """
SELECT station_id, latitude, longitude, timestamp_utc, air_temp_c, rolling_mean,
       air_temp_c - rolling_mean AS anomaly, n_window
FROM (
    SELECT *,
           avg(air_temp_c) OVER w AS rolling_mean,
           count(air_temp_c) OVER w AS n_window
    FROM current_observations
    WHERE air_temp_c IS NOT NULL AND station_id IS NOT NULL
    WINDOW w AS (PARTITION BY station_id ORDER BY epoch_us(timestamp_utc)
                 RANGE BETWEEN 2591999999999 PRECEDING AND CURRENT ROW)
)
"""
TEMPERATURE_OUTLIERS = """
SELECT station_id, timestamp_utc, latitude, longitude, air_temp_c, median, mad, (air_temp_c - median) / mad AS robust_z
FROM (
    SELECT *, quantile_cont(dev, 0.5) OVER (PARTITION BY station_id, month) AS mad
    FROM (
        SELECT *, abs(air_temp_c - median) AS dev
        FROM (
            SELECT *, strftime(timestamp_utc, '%Y-%m') AS month,
                   quantile_cont(air_temp_c, 0.5) OVER (PARTITION BY station_id, strftime(timestamp_utc, '%Y-%m')) AS median
            FROM current_observations WHERE air_temp_c IS NOT NULL
        )
    )
) WHERE mad > 0 AND dev > 5 * mad
"""
CHECK_FILES_PRESENT = """
SELECT r.file_name AS source_file, r.station_id, r.request_date, 'file_present' AS "check",
       CASE WHEN l.has_data IS NULL THEN 'missing' ELSE 'empty' END AS detail
FROM (""" + DAILY_REQUEST_MANIFEST + """) r
LEFT JOIN (SELECT file_name, bool_or(byte_size > 0) AS has_data FROM obs_files GROUP BY 1) l USING (file_name)
WHERE NOT coalesce(l.has_data, false)
"""
QUARANTINE_OBSERVATIONS = """
SELECT *, list_filter([
    CASE WHEN timestamp_utc IS NULL THEN 'null_time' END,
    CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_location' END,
    CASE WHEN air_temp_c IS NULL AND wind_speed_kmh IS NULL THEN 'no_measure' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM staged_observations
"""
NEAREST_POINT_MATCH = """
SELECT obs_latitude, obs_longitude, solar_latitude, solar_longitude, distance_deg FROM (
    SELECT o.latitude AS obs_latitude, o.longitude AS obs_longitude, s.latitude AS solar_latitude,
           s.longitude AS solar_longitude,
           sqrt((o.latitude - s.latitude) * (o.latitude - s.latitude)
                + (o.longitude - s.longitude) * (o.longitude - s.longitude)) AS distance_deg,
           row_number() OVER (PARTITION BY o.latitude, o.longitude
                              ORDER BY sqrt((o.latitude - s.latitude) * (o.latitude - s.latitude)
                                            + (o.longitude - s.longitude) * (o.longitude - s.longitude)),
                                       s.latitude, s.longitude) AS rn
    FROM (SELECT DISTINCT latitude, longitude FROM staged_observations WHERE latitude IS NOT NULL AND longitude IS NOT NULL) o
    JOIN (SELECT DISTINCT latitude, longitude FROM staged_solar WHERE latitude IS NOT NULL AND longitude IS NOT NULL) s
      ON sqrt((o.latitude - s.latitude) * (o.latitude - s.latitude)
              + (o.longitude - s.longitude) * (o.longitude - s.longitude)) <= 0.05
) WHERE rn = 1
"""


CHECK_REQUIRED_COLUMNS = """
SELECT file_id, file_name AS source_file, missing FROM (
    SELECT file_id, file_name,
           list_filter(['Date/Time (LST)', 'Longitude (x)', 'Latitude (y)', 'Temp (°C)', 'Wind Spd (km/h)'],
                       lambda c: NOT list_contains(fields, c)) AS missing
    FROM header_fields
) WHERE len(missing) > 0
"""
CHECK_TIMESTAMPS = r"""
SELECT h.file_id, h.file_name AS source_file,
       CASE WHEN list_contains(h.fields, 'Date/Time (LST)') THEN 'unparseable_time' ELSE 'no_time_column' END AS "check",
       coalesce(c.n, 0)::BIGINT AS rows,
       CASE WHEN list_contains(h.fields, 'Date/Time (LST)') THEN coalesce(c.bad, 0)::BIGINT END AS bad_rows
FROM header_fields h
LEFT JOIN (
    SELECT file_id, count(*) AS n,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?')
                                  AND try_strptime(replace(t, 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) IS NOT NULL,
                                  false)) AS bad
    FROM (SELECT file_id, trim(date_time_lst, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM obs_rows)
    GROUP BY 1
) c ON c.file_id = h.file_id
WHERE NOT list_contains(h.fields, 'Date/Time (LST)') OR coalesce(c.bad, 0) > 0
"""
FILL_HOURLY_GAPS = """
SELECT g.latitude, g.longitude, g.timestamp_utc, c.air_temp_c, c.wind_speed_kmh, c.timestamp_utc IS NULL AS is_filled
FROM (
    SELECT latitude, longitude, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS timestamp_utc
    FROM (SELECT latitude, longitude, min(timestamp_utc) AS lo, max(timestamp_utc) AS hi
          FROM current_observations GROUP BY 1, 2)
) g
LEFT JOIN current_observations c USING (latitude, longitude, timestamp_utc)
"""
TOLERANT_WEATHER_FACT = """
SELECT o.timestamp_utc, o.latitude, o.longitude, o.air_temp_c, o.wind_speed_kmh,
       s.ghi_wm2, s.dni_wm2, s.dif_wm2,
       o.air_temp_c - (SELECT avg(air_temp_c) FROM staged_observations) AS temp_anomaly_c,
       (CASE WHEN o.wind_speed_kmh >= 50 THEN 1 ELSE 0 END)::INTEGER AS wind_flag_high,
       (s.ghi_wm2 + s.dni_wm2) / 2 AS solar_score,
       m.solar_latitude, m.solar_longitude
FROM staged_observations o
JOIN (""" + NEAREST_POINT_MATCH + """) m ON m.obs_latitude = o.latitude AND m.obs_longitude = o.longitude
JOIN staged_solar s
  ON s.latitude = m.solar_latitude AND s.longitude = m.solar_longitude AND s.timestamp_utc = o.timestamp_utc
WHERE o.timestamp_utc IS NOT NULL
"""
MODEL_VS_STATION_TEMPERATURE = """
SELECT c.station_id, strftime(c.timestamp_utc, '%Y-%m') AS month, count(*)::BIGINT AS n,
       avg(c.air_temp_c - m.t2m_c) AS mean_bias, avg(abs(c.air_temp_c - m.t2m_c)) AS mean_abs_diff
FROM current_observations c
JOIN (
    SELECT p.station_id, w.timestamp_utc, w.t2m_c FROM (
        SELECT w.*, row_number() OVER (PARTITION BY w.point_id, w.timestamp_utc ORDER BY d.fetched_at DESC, w.doc_id DESC) AS rn
        FROM staged_solar_wide w JOIN solar_docs d ON d.doc_id = w.doc_id
        WHERE w.timestamp_utc IS NOT NULL AND w.t2m_c IS NOT NULL
    ) w JOIN solar_points p ON p.point_id = w.point_id
    WHERE w.rn = 1 AND p.station_id IS NOT NULL
) m ON m.station_id = c.station_id AND m.timestamp_utc = c.timestamp_utc
WHERE c.air_temp_c IS NOT NULL
GROUP BY 1, 2
"""


HIGH_WIND_ALERTS = """
SELECT station_id, timestamp_utc, landed_at AS first_seen, file_id AS first_file_id, peak_wind FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, timestamp_utc ORDER BY landed_at, file_id) AS rn,
           max(wind_speed_kmh) OVER (PARTITION BY station_id, timestamp_utc) AS peak_wind
    FROM staged_with_landing WHERE timestamp_utc IS NOT NULL AND wind_speed_kmh >= 50
) WHERE rn = 1
"""
DAILY_STATION_STATS = """
SELECT station_id, CAST(timestamp_utc AS DATE) AS day, count(*)::BIGINT AS rows,
       avg(air_temp_c) AS temp_mean, max(wind_speed_kmh) AS wind_max
FROM staged_with_landing
WHERE timestamp_utc IS NOT NULL
  AND landed_at <= CAST(CAST(timestamp_utc AS DATE) + 1 AS TIMESTAMP) + INTERVAL 72 HOUR
GROUP BY 1, 2
"""
LATE_ARRIVALS = """
SELECT station_id, strftime(timestamp_utc, '%Y-%m') AS month, count(*)::BIGINT AS late_rows
FROM staged_with_landing
WHERE timestamp_utc IS NOT NULL
  AND landed_at > CAST(CAST(timestamp_utc AS DATE) + 1 AS TIMESTAMP) + INTERVAL 72 HOUR
GROUP BY 1, 2
"""
OBS_SOLAR_JOIN = """
SELECT timestamp_utc, latitude, longitude, air_temp_c, wind_speed_kmh, ghi_wm2, dni_wm2, dif_wm2,
       wind_flag_high, solar_score
FROM weather_fact
"""


SOLAR_DOCUMENT_FINDINGS = r"""
WITH d AS (
    SELECT doc_id, file_name, http_status, body,
           CASE WHEN body IS NOT NULL AND length(body) > 0 AND json_valid(body) AND json_type(body) = 'OBJECT'
                THEN body END AS j
    FROM solar_docs
), params AS (
    SELECT * FROM (VALUES ('ALLSKY_SFC_SW_DWN'), ('ALLSKY_SFC_SW_DNI'), ('ALLSKY_SFC_SW_DIFF')) t(p)
)
SELECT doc_id, file_name AS source_file, 'http_error' AS "check", NULL::VARCHAR AS detail FROM d WHERE http_status <> 200
UNION ALL
SELECT doc_id, file_name, 'no_body', NULL FROM d WHERE body IS NULL OR length(body) = 0
UNION ALL
SELECT doc_id, file_name, 'not_json', NULL FROM d WHERE body IS NOT NULL AND length(body) > 0 AND j IS NULL
UNION ALL
SELECT doc_id, file_name, 'no_coordinates', NULL FROM d
WHERE j IS NOT NULL
  AND NOT (coalesce(json_type(j, '$.geometry.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false)
           AND coalesce(json_type(j, '$.geometry.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false))
UNION ALL
SELECT doc_id, file_name, 'missing_parameter', p FROM d, params
WHERE j IS NOT NULL AND coalesce(json_type(j, '$.properties.parameter.' || p), 'NULL') <> 'OBJECT'
UNION ALL
SELECT DISTINCT d.doc_id, d.file_name, 'bad_hour_key', e.key
FROM d, params, json_each(d.j, '$.properties.parameter.' || params.p) e
WHERE d.j IS NOT NULL
  AND NOT coalesce(regexp_full_match(e.key, '\d{10}') AND try_strptime(e.key, '%Y%m%d%H') IS NOT NULL, false)
"""
LANDING_FINDINGS = """
SELECT source_file, 'required_columns' AS "check", array_to_string(missing, ', ') AS detail
FROM (""" + CHECK_REQUIRED_COLUMNS + """)
UNION ALL
SELECT source_file, "check", bad_rows::VARCHAR FROM (""" + CHECK_TIMESTAMPS + """)
UNION ALL
SELECT source_file, "check", detail FROM (""" + SOLAR_DOCUMENT_FINDINGS + """)
"""
QUALITY_FINDINGS = """
SELECT source_file, "check", detail FROM (""" + CHECK_FILES_PRESENT + """)
UNION ALL
""" + LANDING_FINDINGS
STATION_REGISTER_MISMATCHES = r"""
WITH rows AS (
    SELECT r.file_id, f.station_id,
           replace(lower(regexp_replace(r.station_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'ß', 'ss') AS name,
           replace(lower(regexp_replace(r.climate_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'ß', 'ss') AS code,
           TRY_CAST(trim(r.latitude_y) AS DOUBLE) AS lat, TRY_CAST(trim(r.longitude_x) AS DOUBLE) AS lon,
           replace(lower(regexp_replace(s.station_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'ß', 'ss') AS reg_name,
           replace(lower(regexp_replace(s.climate_id, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'ß', 'ss') AS reg_code,
           s.latitude AS reg_lat, s.longitude AS reg_lon
    FROM obs_rows r JOIN obs_files f ON f.file_id = r.file_id JOIN stations s ON s.station_id = f.station_id
)
SELECT file_id::BIGINT AS file_id, station_id::BIGINT AS station_id,
       bool_or(coalesce(name <> reg_name, false)) AS name_mismatch,
       bool_or(coalesce(code <> reg_code, false)) AS id_mismatch,
       bool_or(coalesce(NOT isnan(lat) AND NOT isinf(lat) AND abs(lat - reg_lat) > 0.001, false)
               OR coalesce(NOT isnan(lon) AND NOT isinf(lon) AND abs(lon - reg_lon) > 0.001, false)) AS location_mismatch
FROM rows GROUP BY 1, 2
HAVING bool_or(coalesce(name <> reg_name, false)) OR bool_or(coalesce(code <> reg_code, false))
    OR bool_or(coalesce(NOT isnan(lat) AND NOT isinf(lat) AND abs(lat - reg_lat) > 0.001, false)
               OR coalesce(NOT isnan(lon) AND NOT isinf(lon) AND abs(lon - reg_lon) > 0.001, false))
"""
INTERPOLATE_TEMPERATURE_GAPS = """
SELECT latitude, longitude, timestamp_utc,
       CASE WHEN can THEN v0 + (v1 - v0) * ((epoch_us(timestamp_utc) - t0) / (t1 - t0)::DOUBLE) ELSE air_temp_c END
           AS air_temp_c,
       can AS is_interpolated
FROM (
    SELECT *, coalesce(air_temp_c IS NULL AND t0 IS NOT NULL AND t1 IS NOT NULL AND t1 - t0 <= 6 * 3600000000, false) AS can
    FROM (
        SELECT *,
               last_value(CASE WHEN air_temp_c IS NOT NULL THEN epoch_us(timestamp_utc) END IGNORE NULLS) OVER p AS t0,
               last_value(air_temp_c IGNORE NULLS) OVER p AS v0,
               first_value(CASE WHEN air_temp_c IS NOT NULL THEN epoch_us(timestamp_utc) END IGNORE NULLS) OVER n AS t1,
               first_value(air_temp_c IGNORE NULLS) OVER n AS v1
        FROM (""" + FILL_HOURLY_GAPS + """)
        WINDOW p AS (PARTITION BY latitude, longitude ORDER BY timestamp_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               n AS (PARTITION BY latitude, longitude ORDER BY timestamp_utc ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
)
"""


EXPORT_REPORT_CSV = """
SELECT 1 AS report, 'best_solar_day' AS name, count(*)::BIGINT AS row_count FROM (""" + BEST_SOLAR_DAY + """)
UNION ALL SELECT 2, 'top_ghi_day', count(*)::BIGINT FROM (""" + TOP_GHI_DAY + """)
UNION ALL SELECT 3, 'windiest_hour', count(*)::BIGINT FROM (""" + WINDIEST_HOUR + """)
UNION ALL SELECT 4, 'temperature_ghi_correlation', count(*)::BIGINT FROM (""" + TEMPERATURE_GHI_CORRELATION + """)
UNION ALL SELECT 5, 'top_temperature_anomalies', count(*)::BIGINT FROM (""" + TOP_TEMPERATURE_ANOMALIES + """)
"""
EXPORT_CLEAN_CSV = """
SELECT 'observations' AS feed, file_id AS source_id, count(*)::BIGINT AS row_count FROM staged_observations GROUP BY 2
UNION ALL
SELECT 'solar', doc_id, count(*)::BIGINT FROM staged_solar GROUP BY 2
"""
STATION_PROXIMITY_CLUSTERS = """
WITH RECURSIVE edges AS (
    SELECT a.station_id AS src, b.station_id AS dst
    FROM stations a JOIN stations b
      ON a.station_id <> b.station_id
     AND sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude)
              + (a.longitude - b.longitude) * (a.longitude - b.longitude)) <= 0.5
), reach(station_id, label) AS (
    SELECT station_id, station_id FROM stations
    UNION
    SELECT e.src, r.label FROM reach r JOIN edges e ON e.dst = r.station_id
), labels AS (
    SELECT station_id, min(label) AS cluster_id FROM reach GROUP BY 1
)
SELECT station_id, cluster_id, count(*) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_size FROM labels
"""


def over_staged_with_landing(body: str) -> str:
    return _with(
        body,
        ("staged_observations", STAGED_OBSERVATIONS),
        ("staged_with_landing", STAGED_OBSERVATIONS_WITH_LANDING),
    )


def over_solar_with_fetch(body: str) -> str:
    return _with(body, ("staged_solar", STAGED_SOLAR), ("solar_with_fetch", STAGED_SOLAR_WITH_FETCH))


def over_staged_both(body: str) -> str:
    return _with(body, ("staged_observations", STAGED_OBSERVATIONS), ("staged_solar", STAGED_SOLAR))


# Per location and solar hour, the values of the latest document, then the largest doc_id.
CURRENT_SOLAR = """
SELECT latitude, longitude, timestamp_utc, ghi_wm2, dni_wm2, dif_wm2
FROM (
    SELECT s.*, row_number() OVER (PARTITION BY s.latitude, s.longitude, s.timestamp_utc
                                   ORDER BY d.fetched_at DESC, s.doc_id DESC) AS rn
    FROM staged_solar s JOIN solar_docs d ON d.doc_id = s.doc_id
    WHERE s.timestamp_utc IS NOT NULL
) WHERE rn = 1
"""
FACT_MEASURES = """
o.air_temp_c, o.wind_speed_kmh, s.ghi_wm2, s.dni_wm2, s.dif_wm2,
o.air_temp_c - (SELECT avg(air_temp_c) FROM current_observations) AS temp_anomaly_c,
CASE WHEN o.wind_speed_kmh >= 50 THEN 1 ELSE 0 END AS wind_flag_high,
(s.ghi_wm2 + s.dni_wm2) / 2 AS solar_score
"""
CURRENT_FACT = f"""
SELECT o.timestamp_utc, o.latitude, o.longitude, {FACT_MEASURES}
FROM current_observations o JOIN current_solar s USING (latitude, longitude, timestamp_utc)
"""


def over_current_fact(body: str) -> str:
    return _with(
        body,
        ("staged_observations", STAGED_OBSERVATIONS),
        ("staged_solar", STAGED_SOLAR),
        ("current_observations", CURRENT_OBSERVATIONS),
        ("current_solar", CURRENT_SOLAR),
        ("point_match", NEAREST_POINT_MATCH),
        ("current_fact", CURRENT_FACT),
    )


LOCATION_RANK_CORRELATION = """
SELECT latitude, longitude, count(x)::BIGINT AS n,
       CASE WHEN count(x) >= 2 AND min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM (
    SELECT f.latitude, f.longitude, r.x, r.y
    FROM current_fact f LEFT JOIN (
        SELECT latitude, longitude, timestamp_utc,
               rank() OVER (PARTITION BY latitude, longitude ORDER BY air_temp_c)
                   + (count(*) OVER (PARTITION BY latitude, longitude, air_temp_c) - 1) / 2.0 AS x,
               rank() OVER (PARTITION BY latitude, longitude ORDER BY ghi_wm2)
                   + (count(*) OVER (PARTITION BY latitude, longitude, ghi_wm2) - 1) / 2.0 AS y
        FROM current_fact WHERE air_temp_c IS NOT NULL AND ghi_wm2 IS NOT NULL
    ) r USING (latitude, longitude, timestamp_utc)
)
GROUP BY ALL
"""
# Every pair at most half an hour apart, then the nearest, the earlier one first.
NEAREST_HOUR_WEATHER_FACT = f"""
SELECT o.timestamp_utc, o.latitude, o.longitude, {FACT_MEASURES},
       s.timestamp_utc AS solar_timestamp_utc, s.latitude AS solar_latitude, s.longitude AS solar_longitude
FROM current_observations o
JOIN point_match m ON m.obs_latitude = o.latitude AND m.obs_longitude = o.longitude
JOIN current_solar s ON s.latitude = m.solar_latitude AND s.longitude = m.solar_longitude
    AND s.timestamp_utc BETWEEN o.timestamp_utc - INTERVAL 30 MINUTE AND o.timestamp_utc + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY o.latitude, o.longitude, o.timestamp_utc
                           ORDER BY abs(epoch_us(s.timestamp_utc) - epoch_us(o.timestamp_utc)), s.timestamp_utc) = 1
"""
COVERAGE_BY_LOAD = """
SELECT * FROM (WITH hours AS (
    SELECT o.station_id, o.timestamp_utc, strftime(timezone('UTC', f.landed_at), '%Y-%m') AS load_month, count(*) AS n
    FROM staged_observations o JOIN obs_files f ON f.file_id = o.file_id
    WHERE o.timestamp_utc IS NOT NULL GROUP BY ALL
), first_seen AS (
    SELECT *, row_number() OVER (PARTITION BY station_id, timestamp_utc ORDER BY load_month) = 1 AS is_new FROM hours
), loads AS (
    SELECT station_id, load_month, sum(n)::BIGINT AS rows, count(*)::BIGINT AS hours_in_load,
           count(*) FILTER (is_new)::BIGINT AS new_hours
    FROM first_seen GROUP BY ALL
)
SELECT *, (sum(new_hours) OVER (PARTITION BY station_id ORDER BY load_month))::BIGINT AS total_hours FROM loads)
"""

RESULT_SQL = {
    "current_weather_fact": over_current_fact("SELECT * FROM current_fact"),
    "location_rank_correlation": over_current_fact(LOCATION_RANK_CORRELATION),
    "nearest_hour_weather_fact": over_current_fact(NEAREST_HOUR_WEATHER_FACT),
    "coverage_by_load": over_staged_observations(COVERAGE_BY_LOAD),
    "stage_observations": STAGED_OBSERVATIONS,
    "stage_solar": STAGED_SOLAR,
    "build_weather_fact": over_fact("SELECT * FROM weather_fact"),
    "mean_temperature_baseline": over_staged_observations(MEAN_TEMPERATURE_BASELINE),
    "daily_avg_solar_score": over_fact(DAILY_AVG_SOLAR_SCORE),
    "daily_total_ghi": over_fact(DAILY_TOTAL_GHI),
    "hourly_wind_events": over_fact(HOURLY_WIND_EVENTS),
    "pair_moments": over_fact(PAIR_MOMENTS),
    "distinct_anomaly_rows": over_fact(DISTINCT_ANOMALY_ROWS),
    "best_solar_day": over_fact(BEST_SOLAR_DAY),
    "top_ghi_day": over_fact(TOP_GHI_DAY),
    "windiest_hour": over_fact(WINDIEST_HOUR),
    "temperature_ghi_correlation": over_fact(TEMPERATURE_GHI_CORRELATION),
    "top_temperature_anomalies": over_fact(TOP_TEMPERATURE_ANOMALIES),
    "location_monthly_report": over_fact(LOCATION_MONTHLY_REPORT),
    "daily_request_manifest": DAILY_REQUEST_MANIFEST,
    "range_request_manifest": RANGE_REQUEST_MANIFEST,
    "late_landings": LATE_LANDINGS,
    "check_duplicate_keys": over_staged_observations(CHECK_DUPLICATE_KEYS),
    "station_month_coverage": over_staged_observations(STATION_MONTH_COVERAGE),
    "check_hourly_continuity": over_staged_observations(CHECK_HOURLY_CONTINUITY),
    "upsert_latest_observations": over_current("SELECT * FROM current_observations"),
    "station_daily_summary": over_current(STATION_DAILY_SUMMARY),
    "hourly_temperature_climatology": over_current(HOURLY_TEMPERATURE_CLIMATOLOGY),
    "station_temperature_anomaly": over_staged_observations(STATION_TEMPERATURE_ANOMALY),
    "solar_completeness": over_staged_solar(SOLAR_COMPLETENESS),
    "location_temperature_correlation": over_fact(LOCATION_TEMPERATURE_CORRELATION),
    "windiest_hour_by_location": over_fact(WINDIEST_HOUR_BY_LOCATION),
    "best_solar_day_by_location": over_fact(BEST_SOLAR_DAY_BY_LOCATION),
    "ghi_temperature_regression": over_fact(GHI_TEMPERATURE_REGRESSION),
    "observation_revisions": over_staged_with_landing(OBSERVATION_REVISIONS),
    "solar_revisions": over_solar_with_fetch(SOLAR_REVISIONS),
    "daily_solar_energy_by_point": over_solar_with_fetch(DAILY_SOLAR_ENERGY_BY_POINT),
    "top_anomaly_stations": over_staged_observations(TOP_ANOMALY_STATIONS),
    "high_wind_episodes": over_current(HIGH_WIND_EPISODES),
    "rolling_30day_temperature_anomaly": over_current(ROLLING_30DAY_TEMPERATURE_ANOMALY),
    "temperature_outliers": over_current(TEMPERATURE_OUTLIERS),
    "check_files_present": CHECK_FILES_PRESENT,
    "quarantine_observations": over_staged_observations(QUARANTINE_OBSERVATIONS),
    "nearest_point_match": over_staged_both(NEAREST_POINT_MATCH),
    "dst_null_times": DST_NULL_TIMES,
    "check_required_columns": _with(CHECK_REQUIRED_COLUMNS, ("header_fields", HEADER_FIELDS)),
    "check_timestamps": _with(CHECK_TIMESTAMPS, ("header_fields", HEADER_FIELDS)),
    "fill_hourly_gaps": over_current(FILL_HOURLY_GAPS),
    "tolerant_weather_fact": over_staged_both(TOLERANT_WEATHER_FACT),
    "high_wind_alerts": over_staged_with_landing(HIGH_WIND_ALERTS),
    "daily_station_stats": over_staged_with_landing(DAILY_STATION_STATS),
    "late_arrivals": over_staged_with_landing(LATE_ARRIVALS),
    "run_weather_etl": over_fact("SELECT * FROM weather_fact"),
    "export_report_csv": over_fact(EXPORT_REPORT_CSV),
    "export_clean_csv": over_staged_both(EXPORT_CLEAN_CSV),
    "reload_clean_csv": STAGED_OBSERVATIONS,
    "incremental_observation_load": STAGED_OBSERVATIONS,
    "station_proximity_clusters": STATION_PROXIMITY_CLUSTERS,
    "solar_document_findings": SOLAR_DOCUMENT_FINDINGS,
    "quality_findings": _with(QUALITY_FINDINGS, ("header_fields", HEADER_FIELDS)),
    "station_register_mismatches": STATION_REGISTER_MISMATCHES,
    "interpolate_temperature_gaps": over_current(INTERPOLATE_TEMPERATURE_GAPS),
}
