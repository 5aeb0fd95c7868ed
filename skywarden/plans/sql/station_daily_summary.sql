-- Per station and UTC day: counts and temperature, wind and humidity statistics.
SELECT station_sk, CAST(timezone('UTC', observation_timestamp) AS DATE) AS obs_date,
       count(*) AS n_readings, count(temperature) AS n_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       CASE WHEN count(temperature) > 0
            THEN CAST(sum(CAST(round(temperature * 100) AS BIGINT)) AS DOUBLE) / (count(temperature) * 100.0) END
         AS mean_temperature,
       max(wind_speed) AS max_wind_speed, min(humidity) AS min_humidity
FROM fact_observation GROUP BY ALL
