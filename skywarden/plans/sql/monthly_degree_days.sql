WITH local AS (
  SELECT d.station_id, f.temperature,
         CAST(timezone(coalesce(z.name, 'UTC'), f.observation_timestamp) AS DATE) AS day
  FROM fact_observation f
  JOIN dim_station d USING (station_sk)
  LEFT JOIN (SELECT DISTINCT name FROM pg_timezone_names()) z ON z.name = d.station_timezone
  WHERE f.temperature IS NOT NULL
), days AS (
  SELECT station_id, day, (min(temperature) + max(temperature)) * 0.5 - 18.00 AS above
  FROM local GROUP BY station_id, day
)
SELECT station_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_days,
       sum(greatest(-above, 0)) AS heating_degree_days, sum(greatest(above, 0)) AS cooling_degree_days
FROM days GROUP BY ALL
