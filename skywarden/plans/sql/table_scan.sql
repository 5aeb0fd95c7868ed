-- Row and NULL counts per column of the stored tables.
SELECT 'dim_station' AS table_name, c AS column_name, n_rows, n_null FROM (
  SELECT count(*) AS n_rows,
    count(*) - count(station_sk) AS station_sk, count(*) - count(station_id) AS station_id,
    count(*) - count(station_name) AS station_name, count(*) - count(station_timezone) AS station_timezone,
    count(*) - count(latitude) AS latitude, count(*) - count(longitude) AS longitude,
    count(*) - count(last_observation_at) AS last_observation_at
  FROM dim_station
) UNPIVOT (n_null FOR c IN (station_sk, station_id, station_name, station_timezone, latitude, longitude, last_observation_at))
UNION ALL
SELECT 'fact_observation', c, n_rows, n_null FROM (
  SELECT count(*) AS n_rows,
    count(*) - count(station_sk) AS station_sk, count(*) - count(observation_timestamp) AS observation_timestamp,
    count(*) - count(temperature) AS temperature, count(*) - count(wind_speed) AS wind_speed,
    count(*) - count(humidity) AS humidity
  FROM fact_observation
) UNPIVOT (n_null FOR c IN (station_sk, observation_timestamp, temperature, wind_speed, humidity))
