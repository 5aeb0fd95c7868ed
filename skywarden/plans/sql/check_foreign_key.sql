-- Stored observation keys missing from the dimension.
SELECT station_sk, count(*) AS n_rows FROM fact_observation
WHERE station_sk NOT IN (SELECT station_sk FROM dim_station) GROUP BY ALL
