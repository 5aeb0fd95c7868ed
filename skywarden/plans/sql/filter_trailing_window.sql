-- Readings from 2024-02-28 12:00 UTC on with a non-NULL wind speed.
SELECT station_sk, observation_timestamp, wind_speed
FROM fact_observation
WHERE wind_speed IS NOT NULL
  AND timezone('UTC', observation_timestamp) >= TIMESTAMP '2024-02-28 12:00:00'
