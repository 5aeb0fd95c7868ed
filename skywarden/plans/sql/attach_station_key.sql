-- Each landed feature with the key of the station its request resolved to.
WITH od AS (
  SELECT fetch_id, request_id, requested_id, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body,
         json_valid(body) AS valid, http_status
  FROM (SELECT DISTINCT ON (fetch_id) * FROM observation_payloads)
), f AS (
  SELECT fetch_id, request_id, requested_id,
         unnest(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                     THEN range(CAST(json_array_length(body, '$.features') AS BIGINT)) ELSE [] END) AS position
  FROM od WHERE http_status = 200 AND valid AND json_type(body) = 'OBJECT'
), sd AS (
  SELECT request_id, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body, json_valid(body) AS valid, http_status
  FROM (SELECT DISTINCT ON (fetch_id) * FROM station_payloads)
), r AS (
  SELECT request_id, min(json_extract_string(body, '$.properties.stationIdentifier')) AS station_id
  FROM sd
  WHERE http_status = 200 AND valid AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.properties.stationIdentifier') = 'VARCHAR'
  GROUP BY request_id
)
SELECT f.fetch_id, CAST(f.position AS INTEGER) AS position, f.requested_id, d.station_sk
FROM f LEFT JOIN r USING (request_id) LEFT JOIN dim_station d ON d.station_id = r.station_id
