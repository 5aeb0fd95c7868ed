-- Last week's mean per station from integer hundredths, rounded half away from zero.
WITH s AS (
  SELECT station_sk, count(temperature) AS n,
         coalesce(sum(CAST(round(temperature * 100) AS BIGINT)), 0) AS cents
  FROM fact_observation
  WHERE timezone('UTC', observation_timestamp) BETWEEN TIMESTAMP '2024-02-26 00:00:00' AND TIMESTAMP '2024-03-04 00:00:00'
  GROUP BY station_sk
)
SELECT station_sk, CAST(cents AS BIGINT) AS sum_cents, n,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18,0)) / 100 END
         ::DECIMAL(7,2) AS rounded
FROM s
