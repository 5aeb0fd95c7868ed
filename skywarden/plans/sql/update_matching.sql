-- The dimension with each cursor raised to the station's latest stored reading.
WITH l AS (SELECT station_sk, max(observation_timestamp) AS latest FROM fact_observation GROUP BY ALL)
SELECT d.station_sk, d.station_id, d.station_name, d.station_timezone, d.latitude, d.longitude,
       CASE WHEN l.latest IS NULL THEN d.last_observation_at
            ELSE greatest(coalesce(d.last_observation_at, l.latest), l.latest) END AS last_observation_at
FROM dim_station d LEFT JOIN l USING (station_sk)
