-- Every fact row with its station's natural id and current name.
SELECT f.station_sk, d.station_id, d.station_name, f.observation_timestamp,
       f.temperature, f.wind_speed, f.humidity
FROM fact_observation f JOIN dim_station d USING (station_sk)
