-- Coordinates of each distinct JSON station document.
WITH d AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, body FROM station_payloads
), j AS (
  SELECT fetch_id, body FROM d WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), c AS (
  SELECT fetch_id,
         CASE WHEN json_type(body, '$.geometry.coordinates') = 'ARRAY'
              THEN CAST(json_array_length(body, '$.geometry.coordinates') AS INTEGER) END AS n,
         body
  FROM j
)
SELECT fetch_id, n AS n_coordinates, coalesce(n >= 2, false) AS complete,
       CASE WHEN n >= 2 THEN CAST(json_extract(body, '$.geometry.coordinates[0]') AS DOUBLE) END AS longitude,
       CASE WHEN n >= 2 THEN CAST(json_extract(body, '$.geometry.coordinates[1]') AS DOUBLE) END AS latitude
FROM c
