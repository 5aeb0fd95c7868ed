-- Stored readings with a wind speed.
SELECT station_sk, observation_timestamp, wind_speed FROM fact_observation WHERE wind_speed IS NOT NULL
