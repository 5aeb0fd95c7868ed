-- The last reading of every station and UTC hour, with the hour's reading count.
WITH h AS (
  SELECT station_sk, date_trunc('hour', timezone('UTC', observation_timestamp)) AS hour,
         count(*) AS n_readings,
         arg_max(struct_pack(t := temperature, w := wind_speed, u := humidity), observation_timestamp) AS l
  FROM fact_observation GROUP BY ALL
)
SELECT station_sk, timezone('UTC', hour) AS hour_start, n_readings,
       l.t AS temperature, l.w AS wind_speed, l.u AS humidity
FROM h
