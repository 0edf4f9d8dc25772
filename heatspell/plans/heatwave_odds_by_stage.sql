-- Closed warm runs by the stages they passed, and how many of them became heatwaves.
WITH parsed AS (
  SELECT file_path, line_no, value,
         rtrim(substr(value, 22, 20), ' ') AS station,
         CASE WHEN regexp_full_match(substr(value, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) END AS obs_date,
         CASE WHEN regexp_full_match(rtrim(substr(value, 310, 20), ' '),
                                     '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   OR rtrim(substr(value, 310, 20), ' ') IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
              THEN try_cast(rtrim(substr(value, 310, 20), ' ') AS DOUBLE) END AS temperature
  FROM raw_lines
  WHERE NOT starts_with(value, '#')),
raw_daily AS (
  SELECT station, obs_date, max(temperature) AS max_temperature FROM parsed
  WHERE obs_date IS NOT NULL AND isfinite(temperature)
  GROUP BY station, obs_date),
feed_daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM readings WHERE isfinite(temperature)
  GROUP BY station, CAST(timezone('UTC', obs_ts) AS DATE)),
combined AS (
  SELECT station, obs_date, max(max_temperature) AS max_temperature
  FROM (SELECT * FROM raw_daily UNION ALL SELECT * FROM feed_daily)
  GROUP BY station, obs_date),
marked AS (
  SELECT *,
         lead(max_temperature) OVER (PARTITION BY station ORDER BY obs_date) AS next_max,
         sum(CASE WHEN max_temperature < 25 THEN 1 ELSE 0 END) OVER (
           PARTITION BY station ORDER BY obs_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM combined),
outcomes AS (
  SELECT station, run_id, count(*) >= 5 AND count_if(max_temperature >= 30) >= 3 AS heatwave
  FROM marked WHERE max_temperature >= 25 AND run_id > 0
  GROUP BY station, run_id HAVING bool_or(next_max < 25)),
stages AS (
  SELECT count(*) AS day, CAST(count_if(e.max_temperature >= 30) AS BIGINT) AS tropical_days,
         any_value(o.heatwave) AS heatwave
  FROM outcomes o
  JOIN marked d ON d.station = o.station AND d.run_id = o.run_id AND d.max_temperature >= 25
  JOIN marked e ON e.station = o.station AND e.run_id = o.run_id AND e.max_temperature >= 25
   AND e.obs_date <= d.obs_date
  GROUP BY d.station, d.obs_date)
SELECT day, tropical_days, count(*) AS runs, CAST(count_if(heatwave) AS BIGINT) AS heatwaves,
       count_if(heatwave) / count(*) AS share
FROM stages GROUP BY day, tropical_days
