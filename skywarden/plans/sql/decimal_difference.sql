-- Difference to the immediately preceding stored row when both wind speeds are non-NULL.
WITH w AS (
  SELECT station_sk, observation_timestamp, wind_speed,
         lag(wind_speed) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS prev
  FROM fact_observation
)
SELECT station_sk, observation_timestamp, CAST(wind_speed - prev AS DECIMAL(6,2)) AS difference
FROM w WHERE wind_speed IS NOT NULL AND prev IS NOT NULL
