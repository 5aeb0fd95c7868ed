WITH long AS (
  SELECT station_sk, observation_timestamp AS t, m.measure, m.value
  FROM (SELECT station_sk, observation_timestamp,
               unnest([{'measure': 'temperature', 'value': temperature},
                       {'measure': 'wind_speed', 'value': wind_speed},
                       {'measure': 'humidity', 'value': humidity}]) AS m
        FROM fact_observation)
), begun AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w THEN 1 ELSE 0 END AS begins
  FROM long WINDOW w AS (PARTITION BY station_sk, measure ORDER BY t)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY station_sk, measure ORDER BY t) AS spell,
         max(t) OVER (PARTITION BY station_sk) AS latest
  FROM begun
)
SELECT station_sk, measure, min(t) AS started_at, max(t) AS ended_at, count(*) AS n_readings,
       any_value(value) AS value, max(t) = any_value(latest) AS ongoing
FROM numbered
GROUP BY station_sk, measure, spell
HAVING count(*) >= 3 AND max(t) - min(t) >= INTERVAL 24 HOUR
