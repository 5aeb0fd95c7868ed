-- The trailing seven-day maximum wind rise for each requested id.
WITH ids AS (
  SELECT DISTINCT regexp_replace(station_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS station_id
  FROM load_requests
), w AS (
  SELECT station_sk, observation_timestamp, wind_speed,
         lag(wind_speed) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS prev
  FROM fact_observation
  WHERE wind_speed IS NOT NULL
    AND timezone('UTC', observation_timestamp) >= TIMESTAMP '2024-02-28 12:00:00'
)
SELECT d.station_id, d.station_name, CAST(max(wind_speed - prev) AS DECIMAL(6,2)) AS max_wind_speed_change
FROM w JOIN dim_station d USING (station_sk)
WHERE prev IS NOT NULL AND d.station_id IN (SELECT station_id FROM ids WHERE station_id <> '')
GROUP BY d.station_id, d.station_name
