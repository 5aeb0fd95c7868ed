-- Consecutive non-NULL trailing wind readings rising by at least 20.00.
WITH w AS (
  SELECT station_sk, observation_timestamp AS to_at, wind_speed,
         lag(observation_timestamp) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS from_at,
         lag(wind_speed) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS prev
  FROM fact_observation
  WHERE wind_speed IS NOT NULL
    AND timezone('UTC', observation_timestamp) >= TIMESTAMP '2024-02-28 12:00:00'
)
SELECT d.station_id, from_at, to_at, CAST(wind_speed - prev AS DECIMAL(6,2)) AS change
FROM w JOIN dim_station d USING (station_sk)
WHERE prev IS NOT NULL AND wind_speed - prev >= 20
