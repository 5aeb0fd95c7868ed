-- Least-squares temperature slope per day over the 28 days before 2024-03-06 12:00 UTC.
WITH p AS (
  SELECT station_sk, (epoch_us(observation_timestamp) - epoch_us(TIMESTAMPTZ '2024-02-07 12:00:00+00')) / 86400000000.0 AS x,
         CAST(temperature AS DOUBLE) AS y
  FROM fact_observation
  WHERE temperature IS NOT NULL
    AND timezone('UTC', observation_timestamp) >= TIMESTAMP '2024-02-07 12:00:00'
    AND timezone('UTC', observation_timestamp) < TIMESTAMP '2024-03-06 12:00:00'
)
SELECT station_sk, count(*) AS n_points, regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept
FROM p GROUP BY ALL HAVING count(*) >= 2 AND var_pop(x) > 0
