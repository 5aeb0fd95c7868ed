-- Typed fields of each distinct station landing.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, run_at, requested_id, http_status, body FROM station_payloads
), j AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok FROM d
)
SELECT fetch_id, run_at, requested_id, http_status, ok AS body_ok,
       CASE WHEN ok AND json_type(body, '$.properties.stationIdentifier') = 'VARCHAR'
            THEN json_extract_string(body, '$.properties.stationIdentifier') END AS station_identifier,
       CASE WHEN ok AND json_type(body, '$.properties.name') = 'VARCHAR'
            THEN json_extract_string(body, '$.properties.name') END AS name,
       CASE WHEN ok AND json_type(body, '$.properties.timeZone') = 'VARCHAR'
            THEN json_extract_string(body, '$.properties.timeZone') END AS time_zone,
       CASE WHEN ok AND json_type(body, '$.geometry.coordinates') = 'ARRAY'
            THEN CAST(json_extract(body, '$.geometry.coordinates') AS DOUBLE[]) END AS coordinates
FROM j
