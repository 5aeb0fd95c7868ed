-- Largest signed rise between consecutive non-NULL wind readings from
-- 2024-02-28 12:00 UTC on (no upper bound), per station.
WITH w AS (
  SELECT station_sk, observation_timestamp, wind_speed,
         lag(wind_speed) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS prev
  FROM fact_observation
  WHERE wind_speed IS NOT NULL
    AND timezone('UTC', observation_timestamp) >= TIMESTAMP '2024-02-28 12:00:00'
)
SELECT d.station_id, d.station_name, CAST(max(wind_speed - prev) AS DECIMAL(6,2)) AS max_wind_speed_change
FROM w JOIN dim_station d USING (station_sk)
WHERE prev IS NOT NULL
GROUP BY d.station_id, d.station_name
