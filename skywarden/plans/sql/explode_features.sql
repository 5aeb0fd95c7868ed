-- One row per feature of each distinct successful JSON-object observation landing.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_id, run_at, http_status, body FROM observation_payloads
), j AS (
  SELECT fetch_id, requested_id, run_at, body FROM d
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), f AS (
  SELECT fetch_id, requested_id, run_at,
         unnest(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                     THEN json_extract(body, '$.features[*]') ELSE [] END) AS feature,
         unnest(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                     THEN range(CAST(json_array_length(body, '$.features') AS BIGINT)) ELSE [] END) AS position
  FROM j
)
SELECT fetch_id, requested_id, run_at, CAST(position AS INTEGER) AS position,
       coalesce(json_type(feature, '$.properties') = 'OBJECT'
                AND len(json_keys(feature, '$.properties')) > 0, false) AS has_properties,
       CASE WHEN json_type(feature, '$.properties.timestamp') = 'VARCHAR'
            THEN json_extract_string(feature, '$.properties.timestamp') END AS timestamp_text
FROM f
