-- Each cursor plus one second, and the first-load start for the run at 2024-03-04 12:00 UTC.
SELECT station_id, last_observation_at, last_observation_at + INTERVAL 1 SECOND AS next_start,
       TIMESTAMPTZ '2024-02-26 12:00:00+00' AS first_load_start
FROM dim_station
