-- Stations whose cursor is NULL or earlier than their latest stored reading.
WITH l AS (SELECT station_sk, max(observation_timestamp) AS latest FROM fact_observation GROUP BY ALL)
SELECT d.station_sk, d.station_id, d.last_observation_at AS old_cursor, l.latest AS new_cursor
FROM dim_station d JOIN l USING (station_sk)
WHERE d.last_observation_at IS NULL OR d.last_observation_at < l.latest
