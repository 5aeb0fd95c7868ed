-- Consecutive readings of a station more than six hours apart.
WITH p AS (
  SELECT station_sk, observation_timestamp AS gap_end,
         lag(observation_timestamp) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS gap_start
  FROM fact_observation
)
SELECT station_sk, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM p WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 21600000000
