-- One row per reading id with its first arrival and number of copies.
SELECT reading_id, max(station) AS station, max(obs_ts) AS obs_ts, max(temperature) AS temperature,
       min(received_at) AS first_received_at, count(*) AS copies
FROM readings GROUP BY reading_id
