-- Per station: first and last observed day, observed days and missing days.
WITH daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM readings WHERE isfinite(temperature)
  GROUP BY station, CAST(timezone('UTC', obs_ts) AS DATE))
SELECT station, min(obs_date) AS first_day, max(obs_date) AS last_day, count(*) AS observed_days,
       CAST((max(obs_date) - min(obs_date) + 1) - count(*) AS BIGINT) AS missing_days
FROM daily GROUP BY station
