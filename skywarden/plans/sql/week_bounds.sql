-- Previous calendar week and trailing-window start for each landed run instant.
SELECT run_at,
       timezone('UTC', date_trunc('week', timezone('UTC', run_at)) - INTERVAL 7 DAY) AS last_week_start,
       timezone('UTC', date_trunc('week', timezone('UTC', run_at))) AS last_week_end,
       run_at - INTERVAL 7 DAY AS wind_window_start,
       run_at - INTERVAL 7 DAY AS first_load_start
FROM (SELECT DISTINCT run_at FROM observation_payloads)
