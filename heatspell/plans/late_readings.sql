-- Readings first received more than 24 hours after they were taken.
WITH first AS (
  SELECT reading_id, max(station) AS station, max(obs_ts) AS obs_ts, min(received_at) AS first_received_at
  FROM readings GROUP BY reading_id)
SELECT reading_id, station, obs_ts, first_received_at,
       (epoch_us(first_received_at) - epoch_us(obs_ts)) / 3600000000.0 AS hours_late
FROM first WHERE epoch_us(first_received_at) - epoch_us(obs_ts) > 86400000000
