-- Ten stations with the largest trailing seven-day wind rise, ties by station id.
WITH w AS (
  SELECT station_sk, wind_speed,
         lag(wind_speed) OVER (PARTITION BY station_sk ORDER BY observation_timestamp) AS prev
  FROM fact_observation
  WHERE wind_speed IS NOT NULL
    AND timezone('UTC', observation_timestamp) >= TIMESTAMP '2024-02-28 12:00:00'
), m AS (
  SELECT d.station_id, d.station_name, CAST(max(wind_speed - prev) AS DECIMAL(6,2)) AS v
  FROM w JOIN dim_station d USING (station_sk) WHERE prev IS NOT NULL
  GROUP BY d.station_id, d.station_name
)
SELECT CAST(row_number() OVER (ORDER BY v DESC, station_id) AS INTEGER) AS rank,
       station_id, station_name, v AS max_wind_speed_change
FROM m ORDER BY v DESC, station_id LIMIT 10
