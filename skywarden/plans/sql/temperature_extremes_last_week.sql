-- Last calendar week's lowest and highest temperature and the first instant of each.
WITH f AS (
  SELECT station_sk, observation_timestamp AS ts, temperature AS t
  FROM fact_observation
  WHERE temperature IS NOT NULL
    AND timezone('UTC', observation_timestamp) BETWEEN TIMESTAMP '2024-02-26 00:00:00' AND TIMESTAMP '2024-03-04 00:00:00'
), e AS (
  SELECT station_sk, min(t) AS lo, max(t) AS hi FROM f GROUP BY station_sk
)
SELECT d.station_id, e.lo AS min_temperature,
       (SELECT min(ts) FROM f WHERE f.station_sk = e.station_sk AND f.t = e.lo) AS min_at,
       e.hi AS max_temperature,
       (SELECT min(ts) FROM f WHERE f.station_sk = e.station_sk AND f.t = e.hi) AS max_at
FROM e JOIN dim_station d USING (station_sk)
