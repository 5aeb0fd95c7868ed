-- Observation keys repeated among landed features or already stored.
WITH od AS (
  SELECT requested_id, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS body, json_valid(body) AS valid, http_status
  FROM (SELECT DISTINCT ON (fetch_id) * FROM observation_payloads)
), f AS (
  SELECT requested_id,
         unnest(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                     THEN json_extract(body, '$.features[*]') ELSE [] END) AS feature
  FROM od WHERE http_status = 200 AND valid AND json_type(body) = 'OBJECT'
), p AS (
  SELECT requested_id,
         CASE WHEN json_type(feature, '$.properties.timestamp') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(feature, '$.properties.timestamp'),
                         '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
              THEN TRY_CAST(json_extract_string(feature, '$.properties.timestamp') AS TIMESTAMPTZ) END AS inst
  FROM f
), landed AS (
  SELECT d.station_sk, p.inst AS observation_timestamp, count(*) AS n_landed
  FROM p JOIN dim_station d ON d.station_id = p.requested_id
  WHERE p.inst IS NOT NULL GROUP BY ALL
), stored AS (
  SELECT station_sk, observation_timestamp, count(*) AS n_stored FROM fact_observation GROUP BY ALL
)
SELECT coalesce(l.station_sk, s.station_sk) AS station_sk,
       coalesce(l.observation_timestamp, s.observation_timestamp) AS observation_timestamp,
       coalesce(l.n_landed, 0) AS n_landed, s.n_stored IS NOT NULL AS stored
FROM landed l FULL JOIN stored s
  ON l.station_sk = s.station_sk AND l.observation_timestamp = s.observation_timestamp
WHERE coalesce(l.n_landed, 0) > 1 OR s.n_stored > 1 OR (l.n_landed IS NOT NULL AND s.n_stored IS NOT NULL)
