-- Whole-history wind and temperature extremes per station.
SELECT station_sk, max(wind_speed) AS max_wind_speed, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature
FROM fact_observation GROUP BY station_sk
