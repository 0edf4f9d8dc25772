-- Each station-day with the maximum of the next observed day.
WITH daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM readings WHERE isfinite(temperature)
  GROUP BY station, CAST(timezone('UTC', obs_ts) AS DATE))
SELECT station, obs_date, max_temperature,
       lead(max_temperature) OVER (PARTITION BY station ORDER BY obs_date) AS next_max
FROM daily
