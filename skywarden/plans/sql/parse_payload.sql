-- Whether each distinct landing's whole body is one JSON object.
WITH s AS (SELECT DISTINCT ON (fetch_id) 'station' AS source, fetch_id, http_status, body FROM station_payloads),
o AS (SELECT DISTINCT ON (fetch_id) 'observation' AS source, fetch_id, http_status, body FROM observation_payloads)
SELECT source, fetch_id, http_status,
       CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_json
FROM (SELECT * FROM s UNION ALL SELECT * FROM o)
