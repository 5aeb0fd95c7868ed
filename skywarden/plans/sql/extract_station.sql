-- Dimension-shaped rows of successful station landings with a non-empty identifier.
WITH sd AS (
  SELECT fetch_id, run_at, requested_id, http_status, json_valid(body) AS valid,
         CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body
  FROM (SELECT DISTINCT ON (fetch_id) * FROM station_payloads)
), a AS (
  SELECT *, json_type(body, '$.geometry.coordinates') = 'ARRAY'
            AND json_array_length(body, '$.geometry.coordinates') >= 2 AS complete
  FROM sd
  WHERE http_status = 200 AND valid AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.properties.stationIdentifier') = 'VARCHAR'
    AND json_extract_string(body, '$.properties.stationIdentifier') <> ''
)
SELECT fetch_id, run_at, requested_id,
       json_extract_string(body, '$.properties.stationIdentifier') AS station_id,
       CASE WHEN json_type(body, '$.properties.name') = 'VARCHAR' THEN json_extract_string(body, '$.properties.name') END AS station_name,
       CASE WHEN json_type(body, '$.properties.timeZone') = 'VARCHAR' THEN json_extract_string(body, '$.properties.timeZone') END AS station_timezone,
       CASE WHEN complete THEN CAST(CAST(json_extract(body, '$.geometry.coordinates[0]') AS DOUBLE) AS DECIMAL(12,8)) END AS longitude,
       CASE WHEN complete THEN CAST(CAST(json_extract(body, '$.geometry.coordinates[1]') AS DOUBLE) AS DECIMAL(12,8)) END AS latitude
FROM a
