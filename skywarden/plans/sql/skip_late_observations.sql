-- Per (requested id, run): parsable features before, inside and after the window
-- from the smallest requested start to the run.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, requested_id, run_at, http_status, query_start, body
  FROM observation_payloads
), j AS (
  SELECT * FROM d
  WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), w AS (
  SELECT requested_id, run_at, min(TRY_CAST(query_start AS TIMESTAMPTZ)) AS lo FROM j GROUP BY ALL
), f AS (
  SELECT requested_id, run_at,
         unnest(CASE WHEN json_type(body, '$.features') = 'ARRAY'
                     THEN json_extract(body, '$.features[*]') ELSE [] END) AS feature
  FROM j
), p AS (
  SELECT requested_id, run_at,
         CASE WHEN json_type(feature, '$.properties.timestamp') = 'VARCHAR'
                   AND regexp_matches(json_extract_string(feature, '$.properties.timestamp'),
                         '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})$')
              THEN TRY_CAST(json_extract_string(feature, '$.properties.timestamp') AS TIMESTAMPTZ) END AS inst
  FROM f
)
SELECT w.requested_id, w.run_at,
       count(p.inst) FILTER (WHERE p.inst < w.lo) AS n_late,
       count(p.inst) FILTER (WHERE p.inst BETWEEN w.lo AND w.run_at) AS n_in_window,
       count(p.inst) FILTER (WHERE p.inst > w.run_at) AS n_after
FROM w LEFT JOIN p USING (requested_id, run_at)
GROUP BY w.requested_id, w.run_at
