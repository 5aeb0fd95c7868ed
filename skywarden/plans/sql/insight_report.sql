-- Per distinct requested id, both insights at 2024-03-06 12:00 UTC with found flags.
WITH ids AS (
  SELECT * FROM (SELECT DISTINCT regexp_replace(station_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS station_id FROM load_requests) WHERE station_id <> ''
), s AS (
  SELECT station_sk, count(temperature) AS n, sum(CAST(round(temperature * 100) AS BIGINT)) AS cents
  FROM fact_observation
  WHERE timezone('UTC', observation_timestamp) BETWEEN TIMESTAMP '2024-02-26 00:00:00' AND TIMESTAMP '2024-03-04 00:00:00'
  GROUP BY station_sk
), w AS (
  SELECT station_sk, wind_speed,
         lag(wind_speed) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS prev
  FROM fact_observation
  WHERE wind_speed IS NOT NULL
    AND timezone('UTC', observation_timestamp) >= TIMESTAMP '2024-02-28 12:00:00'
), m AS (
  SELECT station_sk, max(wind_speed - prev) AS mx FROM w WHERE prev IS NOT NULL GROUP BY station_sk
)
SELECT i.station_id,
       s.station_sk IS NOT NULL AS avg_found,
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18,0)) / 100 END
         ::DECIMAL(7,2) AS avg_temperature,
       m.station_sk IS NOT NULL AS wind_found,
       CAST(m.mx AS DECIMAL(6,2)) AS max_wind_speed_change
FROM ids i LEFT JOIN dim_station d USING (station_id)
LEFT JOIN s ON s.station_sk = d.station_sk LEFT JOIN m ON m.station_sk = d.station_sk
