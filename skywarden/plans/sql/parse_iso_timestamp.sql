-- Each feature timestamp text with its UTC instant when it is a full ISO-8601 date-time with offset.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, http_status, body FROM observation_payloads
), j AS (
  SELECT fetch_id, body FROM d
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), f AS (
  SELECT fetch_id,
         unnest(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                     THEN json_extract(body, '$.features[*]') ELSE [] END) AS feature,
         unnest(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                     THEN range(CAST(json_array_length(body, '$.features') AS BIGINT)) ELSE [] END) AS position
  FROM j
), t AS (
  SELECT fetch_id, CAST(position AS INTEGER) AS position,
         json_extract_string(feature, '$.properties.timestamp') AS timestamp_text
  FROM f WHERE json_type(feature, '$.properties.timestamp') = 'VARCHAR'
), p AS (
  SELECT *, CASE WHEN regexp_matches(timestamp_text,
                 '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
            THEN TRY_CAST(timestamp_text AS TIMESTAMPTZ) END AS parsed
  FROM t
)
SELECT fetch_id, position, timestamp_text, parsed, parsed IS NOT NULL AS ok FROM p
