-- Mean temperature per station and calendar week; a Monday-midnight reading closes two weeks.
WITH f AS (
  SELECT station_sk, timezone('UTC', observation_timestamp) AS ts, temperature FROM fact_observation
), w AS (
  SELECT station_sk, temperature, date_trunc('week', ts) AS week_start FROM f
  UNION ALL
  SELECT station_sk, temperature, date_trunc('week', ts) - INTERVAL 7 DAY FROM f
  WHERE ts = date_trunc('week', ts)
), s AS (
  SELECT station_sk, week_start, count(*) AS n_readings, count(temperature) AS n,
         coalesce(sum(CAST(round(temperature * 100) AS BIGINT)), 0) AS cents
  FROM w GROUP BY ALL
)
SELECT d.station_id, timezone('UTC', week_start) AS week_start, n_readings,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18,0)) / 100 END
         ::DECIMAL(7,2) AS avg_temperature
FROM s JOIN dim_station d USING (station_sk)
