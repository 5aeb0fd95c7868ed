-- The fact table with the UTC date of each reading.
SELECT station_sk, observation_timestamp, temperature, wind_speed, humidity,
       CAST(timezone('UTC', observation_timestamp) AS DATE) AS obs_date
FROM fact_observation
