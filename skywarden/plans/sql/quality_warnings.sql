-- Non-fatal notices per station and reason: station documents under their identifier,
-- observation features (with a non-empty properties object) under the requested id.
WITH sd AS (
  -- Invalid bodies become '{}' so no JSON function ever reads malformed text.
  SELECT fetch_id, http_status, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body,
         json_valid(body) AS valid
  FROM (SELECT DISTINCT ON (fetch_id) fetch_id, http_status, body FROM station_payloads)
), s AS (
  SELECT json_extract_string(body, '$.properties.stationIdentifier') AS station_id,
         coalesce(json_type(body, '$.properties.name'), 'NULL') = 'NULL' AS name_missing,
         json_type(body, '$.properties.name') = 'VARCHAR' AND json_extract_string(body, '$.properties.name') = '' AS name_empty,
         coalesce(json_type(body, '$.properties.timeZone'), 'NULL') = 'NULL'
           OR (json_type(body, '$.properties.timeZone') = 'VARCHAR' AND json_extract_string(body, '$.properties.timeZone') = '') AS tz_missing,
         NOT coalesce(json_type(body, '$.geometry.coordinates') = 'ARRAY'
                      AND json_array_length(body, '$.geometry.coordinates') >= 2, false) AS coords_incomplete
  FROM sd
  WHERE http_status = 200 AND valid AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.properties.stationIdentifier') = 'VARCHAR'
    AND json_extract_string(body, '$.properties.stationIdentifier') <> ''
), od AS (
  SELECT fetch_id, requested_id, http_status, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body,
         json_valid(body) AS valid
  FROM (SELECT DISTINCT ON (fetch_id) fetch_id, requested_id, http_status, body FROM observation_payloads)
), f AS (
  SELECT requested_id,
         unnest(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                     THEN json_extract(body, '$.features[*]') ELSE [] END) AS feature
  FROM od
  WHERE http_status = 200 AND valid AND json_type(body) = 'OBJECT'
), fp AS (
  SELECT requested_id, feature FROM f
  WHERE json_type(feature, '$.properties') = 'OBJECT' AND len(json_keys(feature, '$.properties')) > 0
), notices AS (
  SELECT station_id, 'name_missing' AS reason FROM s WHERE name_missing
  UNION ALL SELECT station_id, 'name_empty' FROM s WHERE name_empty
  UNION ALL SELECT station_id, 'timezone_missing' FROM s WHERE tz_missing
  UNION ALL SELECT station_id, 'coordinates_incomplete' FROM s WHERE coords_incomplete
  UNION ALL SELECT requested_id, 'temperature_missing' FROM fp
    WHERE coalesce(json_type(feature, '$.properties.temperature.value'), 'NULL') = 'NULL'
  UNION ALL SELECT requested_id, 'wind_speed_missing' FROM fp
    WHERE coalesce(json_type(feature, '$.properties.windSpeed.value'), 'NULL') = 'NULL'
  UNION ALL SELECT requested_id, 'humidity_missing' FROM fp
    WHERE coalesce(json_type(feature, '$.properties.relativeHumidity.value'), 'NULL') = 'NULL'
)
SELECT station_id, reason, count(*) AS n FROM notices GROUP BY ALL
