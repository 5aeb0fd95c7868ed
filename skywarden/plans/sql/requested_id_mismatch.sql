-- Successful station fetches whose returned identifier differs from the requested id.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_id, http_status, body FROM station_payloads
), j AS (
  SELECT fetch_id, requested_id, body FROM d
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.properties.stationIdentifier') = 'VARCHAR'
)
SELECT fetch_id, requested_id, json_extract_string(body, '$.properties.stationIdentifier') AS station_identifier,
       lower(json_extract_string(body, '$.properties.stationIdentifier')) = lower(requested_id) AS case_only
FROM j
WHERE json_extract_string(body, '$.properties.stationIdentifier') <> ''
  AND json_extract_string(body, '$.properties.stationIdentifier') <> requested_id
