-- Per distinct observation landing: body check, feature count and features inside the request window.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_id, run_at, http_status, query_start, query_end, body
  FROM observation_payloads
), j AS (
  SELECT *, http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS ok
  FROM d
), f AS (
  SELECT fetch_id, query_start, query_end,
         unnest(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                     THEN json_extract_string(body, '$.features[*].properties.timestamp') ELSE [] END) AS ts
  FROM j WHERE ok
), p AS (
  SELECT fetch_id,
         CASE WHEN regexp_matches(ts, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
              THEN TRY_CAST(ts AS TIMESTAMPTZ) END AS inst,
         TRY_CAST(query_start AS TIMESTAMPTZ) AS lo, TRY_CAST(query_end AS TIMESTAMPTZ) AS hi
  FROM f
), c AS (
  SELECT fetch_id, count(*) FILTER (WHERE inst BETWEEN lo AND hi) AS n_in FROM p GROUP BY fetch_id
)
SELECT j.fetch_id, j.requested_id, j.run_at, j.ok AS body_ok,
       CASE WHEN j.ok THEN CAST(CASE WHEN json_type(j.body, '$.features') = 'ARRAY'
                                     THEN json_array_length(j.body, '$.features') ELSE 0 END AS INTEGER) END AS n_features,
       CASE WHEN j.ok THEN CAST(coalesce(c.n_in, 0) AS INTEGER) END AS n_in_range
FROM j LEFT JOIN c USING (fetch_id)
