-- One instant per landed run, with the start of its request window.
SELECT run_at, run_at AS as_of, run_at - INTERVAL 10 MINUTE AS requests_from
FROM (SELECT run_at FROM station_payloads UNION SELECT run_at FROM observation_payloads)
