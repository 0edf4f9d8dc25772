-- Records over series completed with the region's median of the date plus the station's median offset.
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
placed AS (
  SELECT c.*, region FROM combined c LEFT JOIN stations s ON c.station = s.station),
levels AS (
  SELECT region, obs_date, quantile_disc(max_temperature, 0.5) AS level
  FROM placed WHERE region IS NOT NULL GROUP BY region, obs_date),
offsets AS (
  SELECT station, quantile_disc(max_temperature - level, 0.5) AS station_offset
  FROM placed JOIN levels USING (region, obs_date) GROUP BY station),
spans AS (
  SELECT station, region, min(obs_date) AS first_day, max(obs_date) AS last_day
  FROM placed GROUP BY station, region),
calendar AS (
  SELECT s.station, s.region, l.obs_date, l.level
  FROM spans s JOIN levels l ON s.region = l.region AND l.obs_date BETWEEN s.first_day AND s.last_day),
completed AS (
  SELECT station, obs_date, max_temperature, false AS filled FROM combined
  UNION ALL
  SELECT c.station, c.obs_date, round(c.level + o.station_offset, 2), true
  FROM calendar c JOIN offsets o ON c.station = o.station
  WHERE NOT EXISTS (SELECT 1 FROM combined x WHERE x.station = c.station AND x.obs_date = c.obs_date)),
marked AS (
  SELECT *,
         lead(max_temperature) OVER (PARTITION BY station ORDER BY obs_date) AS next_max,
         sum(CASE WHEN max_temperature < 25 THEN 1 ELSE 0 END) OVER (
           PARTITION BY station ORDER BY obs_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM completed)
SELECT station, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive, count(*) AS duration,
       CAST(count_if(max_temperature >= 30) AS BIGINT) AS number_tropical_days,
       max(max_temperature) AS max_temperature, CAST(count_if(filled) AS BIGINT) AS filled_days
FROM marked WHERE max_temperature >= 25 AND run_id > 0
GROUP BY station, run_id
HAVING bool_or(next_max < 25) AND count(*) >= 5 AND count_if(max_temperature >= 30) >= 3
