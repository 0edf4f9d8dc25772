-- Lowest maximum over each day and the next four observed days of its station.
WITH daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM readings WHERE isfinite(temperature)
  GROUP BY station, CAST(timezone('UTC', obs_ts) AS DATE))
SELECT station, obs_date, max_temperature,
       min(max_temperature) OVER (PARTITION BY station ORDER BY obs_date
                                  ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS forward_min
FROM daily
