-- Run starts numbered from zero per station by date.
WITH daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM readings WHERE isfinite(temperature)
  GROUP BY station, CAST(timezone('UTC', obs_ts) AS DATE)),
bounds AS (
  SELECT station, obs_date, max_temperature,
         lag(max_temperature) OVER (PARTITION BY station ORDER BY obs_date) AS previous_max,
         lead(max_temperature) OVER (PARTITION BY station ORDER BY obs_date) AS next_max,
         min(max_temperature) OVER (PARTITION BY station ORDER BY obs_date
                                    ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS forward_min,
         min(max_temperature) OVER (PARTITION BY station ORDER BY obs_date
                                    ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS trailing_min
  FROM daily),
starts AS (
  SELECT station, obs_date AS start_date FROM bounds
  WHERE max_temperature >= 25 AND previous_max < 25 AND forward_min >= 25),
ends AS (
  SELECT station, obs_date AS end_date FROM bounds
  WHERE max_temperature >= 25 AND next_max < 25 AND trailing_min >= 25)
SELECT station, start_date,
       CAST(row_number() OVER (PARTITION BY station ORDER BY start_date) - 1 AS BIGINT) AS interval_id
FROM starts
