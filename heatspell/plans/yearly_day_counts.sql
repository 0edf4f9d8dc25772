-- Per station and year: observed, warm and tropical days and the hottest maximum.
WITH daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM readings WHERE isfinite(temperature)
  GROUP BY station, CAST(timezone('UTC', obs_ts) AS DATE))
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS observed_days,
       CAST(count_if(max_temperature >= 25) AS BIGINT) AS warm_days,
       CAST(count_if(max_temperature >= 30) AS BIGINT) AS tropical_days,
       max(max_temperature) AS hottest
FROM daily GROUP BY station, year(obs_date)
