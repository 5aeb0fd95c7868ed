-- Never loaded, silent (over 72 h since the last reading) or reporting at 2024-03-06 12:00 UTC.
WITH l AS (SELECT station_sk, max(observation_timestamp) AS last_reading FROM fact_observation GROUP BY ALL)
SELECT d.station_id, l.last_reading,
       CASE WHEN l.last_reading IS NULL THEN 'never_loaded'
            WHEN (epoch_us(TIMESTAMPTZ '2024-03-06 12:00:00+00') - epoch_us(l.last_reading)) / 3600000000.0 > 72 THEN 'silent'
            ELSE 'reporting' END AS status,
       (epoch_us(TIMESTAMPTZ '2024-03-06 12:00:00+00') - epoch_us(l.last_reading)) / 3600000000.0 AS hours_silent,
       coalesce(l.last_reading IS NOT NULL AND (d.last_observation_at IS NULL OR d.last_observation_at < l.last_reading), false) AS cursor_behind
FROM dim_station d LEFT JOIN l USING (station_sk)
