-- Trailing seven-day maximum wind rise per station at every midnight of the history
-- (no upper bound: a pair counts when its earlier reading is at or after midnight - 7 days).
WITH p AS (
  SELECT station_sk, timezone('UTC', observation_timestamp) AS ts, wind_speed,
         lag(timezone('UTC', observation_timestamp)) OVER w AS prev_ts, lag(wind_speed) OVER w AS prev
  FROM fact_observation WHERE wind_speed IS NOT NULL
  WINDOW w AS (PARTITION BY station_sk ORDER BY observation_timestamp)
), b AS (
  SELECT date_trunc('day', min(timezone('UTC', observation_timestamp))) + INTERVAL 1 DAY AS d0,
         date_trunc('day', max(timezone('UTC', observation_timestamp))) + INTERVAL 1 DAY AS d1
  FROM fact_observation
), days AS (
  SELECT unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS d FROM b
)
SELECT p.station_sk, timezone('UTC', days.d) AS as_of_day, CAST(max(wind_speed - prev) AS DECIMAL(6,2)) AS max_wind_speed_change
FROM days JOIN p ON p.prev_ts >= days.d - INTERVAL 7 DAY
WHERE p.prev IS NOT NULL
GROUP BY p.station_sk, days.d
