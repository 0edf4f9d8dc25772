-- The feed's heatwave records, loaded from a stored archive.
WITH feed_daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM readings WHERE isfinite(temperature)
  GROUP BY station, CAST(timezone('UTC', obs_ts) AS DATE)),
marked AS (
  SELECT *,
         lead(max_temperature) OVER (PARTITION BY station ORDER BY obs_date) AS next_max,
         sum(CASE WHEN max_temperature < 25 THEN 1 ELSE 0 END) OVER (
           PARTITION BY station ORDER BY obs_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM feed_daily),
records AS (
  SELECT station, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive,
         count(*) AS duration,
         CAST(count_if(max_temperature >= 30) AS BIGINT) AS number_tropical_days,
         max(max_temperature) AS max_temperature
  FROM marked WHERE max_temperature >= 25 AND run_id > 0
  GROUP BY station, run_id
  HAVING bool_or(next_max < 25) AND count(*) >= 5 AND count_if(max_temperature >= 30) >= 3)
SELECT station, from_inclusive, to_inclusive, duration, number_tropical_days, max_temperature FROM records
