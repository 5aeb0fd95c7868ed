-- Landings stored more than once, per table and fetch.
SELECT 'station' AS source, fetch_id, count(*) AS copies FROM station_payloads GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'observation', fetch_id, count(*) FROM observation_payloads GROUP BY ALL HAVING count(*) > 1
