-- ISO-8601 UTC text of each planned window for the run at 2024-03-04 12:00 UTC.
WITH ids AS (
  SELECT DISTINCT regexp_replace(station_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS station_id
  FROM load_requests
  WHERE timezone('UTC', requested_at) BETWEEN TIMESTAMP '2024-03-04 11:50:00' AND TIMESTAMP '2024-03-04 12:00:00'
), l AS (SELECT station_sk, max(observation_timestamp) AS latest FROM fact_observation GROUP BY ALL),
w AS (
  SELECT d.station_id,
         timezone('UTC', coalesce(greatest(d.last_observation_at, l.latest) + INTERVAL 1 SECOND,
                                  TIMESTAMPTZ '2024-02-26 12:00:00+00')) AS s
  FROM dim_station d JOIN ids USING (station_id) LEFT JOIN l USING (station_sk)
)
SELECT station_id,
       strftime(s, '%Y-%m-%dT%H:%M:%S') ||
         CASE WHEN microsecond(s) % 1000000 <> 0 THEN '.' || lpad(CAST(microsecond(s) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' AS start_text,
       '2024-03-04T12:00:00+00:00' AS end_text
FROM w
