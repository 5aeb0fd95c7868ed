-- Dimension rows whose id a request names, white space stripped, exact match.
SELECT station_sk, station_id, station_name FROM dim_station
WHERE station_id IN (
  SELECT regexp_replace(station_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g')
  FROM load_requests)
