-- Stretches of calendar days without readings inside each station's observed span.
WITH daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM readings WHERE isfinite(temperature)
  GROUP BY station, CAST(timezone('UTC', obs_ts) AS DATE)),
prev AS (
  SELECT station, obs_date, lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS previous_day
  FROM daily)
SELECT station, CAST(previous_day + 1 AS DATE) AS gap_start, CAST(obs_date - 1 AS DATE) AS gap_end,
       CAST(obs_date - previous_day - 1 AS BIGINT) AS days
FROM prev WHERE obs_date - previous_day > 1
