-- Windows for the run at 2024-03-04 12:00 UTC from each requested station's repaired cursor.
WITH ids AS (
  SELECT DISTINCT regexp_replace(station_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS station_id
  FROM load_requests
  WHERE timezone('UTC', requested_at) BETWEEN TIMESTAMP '2024-03-04 11:50:00' AND TIMESTAMP '2024-03-04 12:00:00'
), l AS (SELECT station_sk, max(observation_timestamp) AS latest FROM fact_observation GROUP BY ALL)
SELECT d.station_id, d.station_sk,
       coalesce(greatest(d.last_observation_at, l.latest) + INTERVAL 1 SECOND,
                TIMESTAMPTZ '2024-02-26 12:00:00+00') AS window_start,
       TIMESTAMPTZ '2024-03-04 12:00:00+00' AS window_end
FROM dim_station d JOIN ids USING (station_id) LEFT JOIN l USING (station_sk)
