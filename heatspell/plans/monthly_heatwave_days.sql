-- Per station and month: observed days inside heatwave records, tropical ones, and records touching the month.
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
records AS (
  SELECT station, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive
  FROM marked WHERE max_temperature >= 25 AND run_id > 0
  GROUP BY station, run_id
  HAVING bool_or(next_max < 25) AND count(*) >= 5 AND count_if(max_temperature >= 30) >= 3),
days AS (
  SELECT d.station, d.obs_date, d.max_temperature, r.from_inclusive
  FROM daily d JOIN records r
    ON r.station = d.station AND d.obs_date BETWEEN r.from_inclusive AND r.to_inclusive)
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month,
       count(*) AS heatwave_days, CAST(count_if(max_temperature >= 30) AS BIGINT) AS tropical_days,
       count(DISTINCT from_inclusive) AS records
FROM days GROUP BY station, year(obs_date), month(obs_date)
