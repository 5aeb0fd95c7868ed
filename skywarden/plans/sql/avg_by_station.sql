-- Whole-history mean temperature per station, exact and rounded half away from zero.
WITH s AS (
  SELECT station_sk, count(*) AS n_rows, count(temperature) AS n,
         coalesce(sum(CAST(round(temperature * 100) AS BIGINT)), 0) AS cents
  FROM fact_observation GROUP BY station_sk
)
SELECT d.station_id, d.station_name, n_rows, n AS n_temperature,
       CASE WHEN n > 0 THEN CAST(cents AS DOUBLE) / (n * 100.0) END AS avg_temperature,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18,0)) / 100 END
         ::DECIMAL(7,2) AS avg_rounded
FROM s JOIN dim_station d USING (station_sk)
