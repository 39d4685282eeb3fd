-- Fact rows: exact location-hour join, anomaly against the mean of all staged
-- temperatures, high-wind flag and solar score.
SELECT
    o.timestamp_utc, o.latitude, o.longitude, o.air_temp_c, o.wind_speed_kmh,
    s.ghi_wm2, s.dni_wm2, s.dif_wm2,
    o.air_temp_c - (SELECT avg(air_temp_c) FROM staged_observations) AS temp_anomaly_c,
    (CASE WHEN o.wind_speed_kmh >= 50 THEN 1 ELSE 0 END)::INTEGER AS wind_flag_high,
    (s.ghi_wm2 + s.dni_wm2) / 2 AS solar_score
FROM staged_observations o
JOIN staged_solar s
  ON o.latitude = s.latitude AND o.longitude = s.longitude AND o.timestamp_utc = s.timestamp_utc
