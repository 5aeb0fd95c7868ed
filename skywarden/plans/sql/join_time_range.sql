-- Fact rows inside the calendar week before 2024-03-06, both bounds inclusive.
SELECT station_sk, observation_timestamp, temperature,
       TIMESTAMPTZ '2024-02-26 00:00:00+00' AS week_start,
       TIMESTAMPTZ '2024-03-04 00:00:00+00' AS week_end
FROM fact_observation
WHERE timezone('UTC', observation_timestamp) BETWEEN TIMESTAMP '2024-02-26 00:00:00' AND TIMESTAMP '2024-03-04 00:00:00'
