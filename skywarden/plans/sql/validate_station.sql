-- First failing check of each distinct station landing.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_id, run_at, http_status, body FROM station_payloads
), t AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_obj FROM d
), r AS (
  SELECT fetch_id, requested_id, run_at,
    CASE WHEN http_status <> 200 THEN 'http_status'
         WHEN NOT is_obj THEN 'not_json'
         WHEN coalesce(json_type(body, '$.properties'), '') <> 'OBJECT' THEN 'no_properties'
         WHEN coalesce(json_type(body, '$.properties.stationIdentifier'), '') <> 'VARCHAR'
              OR json_extract_string(body, '$.properties.stationIdentifier') = '' THEN 'no_identifier'
         WHEN length(json_extract_string(body, '$.properties.stationIdentifier')) > 100 THEN 'identifier_too_long'
         WHEN coalesce(json_type(body, '$.properties.name'), '') = 'VARCHAR'
              AND length(json_extract_string(body, '$.properties.name')) > 500 THEN 'name_too_long'
         WHEN coalesce(json_type(body, '$.properties.timeZone'), '') = 'VARCHAR'
              AND length(json_extract_string(body, '$.properties.timeZone')) > 500 THEN 'timezone_too_long'
    END AS reason
  FROM t
)
SELECT fetch_id, requested_id, run_at, reason IS NULL AS accepted, reason FROM r
