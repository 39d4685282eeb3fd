-- Staged solar rows: one per valid document and hour key of the three irradiance
-- parameters; the fill value -999.0 becomes null.
WITH docs AS (
    SELECT doc_id, point_id, CASE WHEN json_valid(body) THEN body END AS j
    FROM solar_docs
), valid AS (
    SELECT doc_id, point_id, j,
           json_extract(j, '$.geometry.coordinates[1]')::DOUBLE AS latitude,
           json_extract(j, '$.geometry.coordinates[0]')::DOUBLE AS longitude
    FROM docs
    WHERE j IS NOT NULL
      AND json_type(j) = 'OBJECT'
      AND json_type(j, '$.geometry.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(j, '$.geometry.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(j, '$.properties.parameter') = 'OBJECT'
), series AS (
    SELECT v.doc_id, 'ghi' AS p, e.key, e.value FROM valid v, json_each(v.j, '$.properties.parameter.ALLSKY_SFC_SW_DWN') e
    UNION ALL
    SELECT v.doc_id, 'dni', e.key, e.value FROM valid v, json_each(v.j, '$.properties.parameter.ALLSKY_SFC_SW_DNI') e
    UNION ALL
    SELECT v.doc_id, 'dif', e.key, e.value FROM valid v, json_each(v.j, '$.properties.parameter.ALLSKY_SFC_SW_DIFF') e
), hours AS (
    SELECT doc_id, key AS hour_key,
           max(CASE WHEN p = 'ghi' THEN x END) AS ghi,
           max(CASE WHEN p = 'dni' THEN x END) AS dni,
           max(CASE WHEN p = 'dif' THEN x END) AS dif,
           count(*) AS n
    FROM (SELECT doc_id, p, key, TRY_CAST(json_extract_string(value, '$') AS DOUBLE) AS x FROM series)
    GROUP BY doc_id, key
)
SELECT
    v.point_id::BIGINT AS point_id,
    h.doc_id::BIGINT AS doc_id,
    h.hour_key,
    CASE WHEN regexp_full_match(h.hour_key, '\d{10}') THEN try_strptime(h.hour_key, '%Y%m%d%H') END AS timestamp_utc,
    v.latitude,
    v.longitude,
    CASE WHEN h.ghi = -999.0 THEN NULL ELSE h.ghi END AS ghi_wm2,
    CASE WHEN h.dni = -999.0 THEN NULL ELSE h.dni END AS dni_wm2,
    CASE WHEN h.dif = -999.0 THEN NULL ELSE h.dif END AS dif_wm2
FROM hours h
JOIN valid v ON v.doc_id = h.doc_id
