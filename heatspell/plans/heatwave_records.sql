-- Heatwave records of the feed: closed warm runs (>= 25.0) of at least 5
-- observed days with at least 3 tropical days (>= 30.0), per station.
WITH daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS t
  FROM readings WHERE isfinite(temperature)
  GROUP BY 1, 2),
marked AS (
  SELECT *,
         lead(t) OVER (PARTITION BY station ORDER BY obs_date) AS next_t,
         sum(CASE WHEN t < 25 THEN 1 ELSE 0 END) OVER (
           PARTITION BY station ORDER BY obs_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM daily)
SELECT station, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive,
       count(*) AS duration, CAST(count_if(t >= 30) AS BIGINT) AS number_tropical_days,
       max(t) AS max_temperature
FROM marked
WHERE t >= 25 AND run_id > 0
GROUP BY station, run_id
HAVING bool_or(next_t < 25) AND count(*) >= 5 AND count_if(t >= 30) >= 3
