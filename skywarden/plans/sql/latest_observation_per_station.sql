-- Latest reading at or before 2024-03-06 12:00 UTC and the latest non-NULL temperature.
WITH f AS (
  SELECT * FROM fact_observation
  WHERE timezone('UTC', observation_timestamp) <= TIMESTAMP '2024-03-06 12:00:00'
), l AS (
  SELECT station_sk, arg_max(struct_pack(at := observation_timestamp, w := wind_speed, h := humidity),
                             observation_timestamp) AS l
  FROM f GROUP BY station_sk
), t AS (
  SELECT station_sk, max(observation_timestamp) AS at, arg_max(temperature, observation_timestamp) AS temperature
  FROM f WHERE temperature IS NOT NULL GROUP BY station_sk
)
SELECT d.station_id, l.l.at AS last_at, l.l.w AS wind_speed, l.l.h AS humidity,
       t.at AS temperature_at, t.temperature
FROM l JOIN dim_station d USING (station_sk) LEFT JOIN t USING (station_sk)
