-- Unrounded mean temperature of the calendar week before 2024-03-06 12:00 UTC,
-- bounds 2024-02-26 00:00 and 2024-03-04 00:00 both inclusive.
WITH f AS (
  SELECT station_sk, timezone('UTC', observation_timestamp) AS ts, temperature
  FROM fact_observation
), s AS (
  SELECT station_sk, count(temperature) AS n,
         sum(CAST(round(temperature * 100) AS BIGINT)) AS cents
  FROM f
  WHERE ts BETWEEN TIMESTAMP '2024-02-26 00:00:00' AND TIMESTAMP '2024-03-04 00:00:00'
  GROUP BY station_sk
)
SELECT d.station_id, d.station_name,
       CASE WHEN n > 0 THEN CAST(cents AS DOUBLE) / (n * 100.0) END AS avg_temperature
FROM s JOIN dim_station d USING (station_sk)
