-- Landed fetches per endpoint, run and final status.
WITH s AS (SELECT DISTINCT ON (fetch_id) 'station' AS endpoint, run_at, http_status, attempts, body FROM station_payloads),
o AS (SELECT DISTINCT ON (fetch_id) 'observations' AS endpoint, run_at, http_status, attempts, body FROM observation_payloads),
a AS (SELECT * FROM s UNION ALL SELECT * FROM o)
SELECT endpoint, run_at, http_status, count(*) AS n_fetches, count(*) FILTER (WHERE attempts > 1) AS n_retried,
       max(attempts) AS max_attempts,
       count(*) FILTER (WHERE http_status = 200 AND NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS n_not_json
FROM a GROUP BY ALL
