-- Every maximal warm run with its summary and closure flags.
WITH daily AS (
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
  FROM daily),
runs AS (
  SELECT station, run_id, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive,
         count(*) AS duration,
         CAST(count_if(max_temperature >= 30) AS BIGINT) AS number_tropical_days,
         max(max_temperature) AS max_temperature,
         run_id > 0 AS closed_before,
         coalesce(bool_or(next_max < 25), false) AS closed_after
  FROM marked WHERE max_temperature >= 25
  GROUP BY station, run_id),
records AS (
  SELECT station, from_inclusive, to_inclusive, duration, number_tropical_days, max_temperature
  FROM runs
  WHERE closed_before AND closed_after AND duration >= 5 AND number_tropical_days >= 3)
SELECT station, from_inclusive, to_inclusive, duration, number_tropical_days, max_temperature, closed_before, closed_after FROM runs
