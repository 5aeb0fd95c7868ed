-- Requested ids with Unicode white space stripped at both ends; blanks are invalid.
SELECT request_id, s AS station_id, s <> '' AS valid
FROM (SELECT request_id, regexp_replace(station_id, '^[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+|[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]+$', '', 'g') AS s FROM load_requests)
