-- Last week's mean rounded half away from zero from integer hundredths, for
-- each requested id (white space stripped at both ends, blanks dropped).
WITH ids AS (
  SELECT DISTINCT regexp_replace(station_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS station_id
  FROM load_requests
), f AS (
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
       CASE WHEN n > 0 THEN CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(18,0)) / 100 END
         ::DECIMAL(7,2) AS avg_temperature
FROM s JOIN dim_station d USING (station_sk)
WHERE d.station_id IN (SELECT station_id FROM ids WHERE station_id <> '')
