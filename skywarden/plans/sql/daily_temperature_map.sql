WITH grid AS (
  SELECT CAST(la.range AS INT) AS lat, CAST(lo.range AS INT) AS lon
  FROM range(-90, 91) la, range(-180, 180) lo
), stations AS (
  SELECT station_sk, CAST(latitude AS DOUBLE) AS slat, CAST(longitude AS DOUBLE) AS slon FROM dim_station
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), near AS (
  SELECT * FROM (
    SELECT station_sk, lat, lon,
           2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(slat - lat) / 2), 2)
             + cos(radians(slat)) * cos(radians(lat)) * pow(sin(radians(slon - lon) / 2), 2)))) AS km
    FROM stations, grid)
  WHERE km <= 100
), means AS (
  SELECT station_sk, CAST(timezone('UTC', observation_timestamp) AS DATE) AS obs_date,
         avg(CAST(temperature AS DOUBLE)) AS mean
  FROM fact_observation WHERE temperature IS NOT NULL GROUP BY ALL
)
SELECT obs_date, lat AS latitude, lon AS longitude, count(*) AS n_stations, min(km) AS nearest_km,
       CASE WHEN min(km) <= 0.001 THEN avg(mean) FILTER (km <= 0.001)
            ELSE sum(mean / (km * km)) FILTER (km > 0.001) / sum(1 / (km * km)) FILTER (km > 0.001) END AS temperature
FROM means JOIN near USING (station_sk)
GROUP BY ALL
