-- Each kept trailing wind reading with the previous kept one and the change.
WITH w AS (
  SELECT station_sk, observation_timestamp, wind_speed,
         lag(wind_speed) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS previous_wind_speed
  FROM fact_observation
  WHERE wind_speed IS NOT NULL
    AND timezone('UTC', observation_timestamp) >= TIMESTAMP '2024-02-28 12:00:00'
)
SELECT station_sk, observation_timestamp, wind_speed, previous_wind_speed,
       CAST(wind_speed - previous_wind_speed AS DECIMAL(6,2)) AS change
FROM w WHERE previous_wind_speed IS NOT NULL
