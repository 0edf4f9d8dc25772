-- The best split of each station's monthly differences from its region, by trying every split.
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
differences AS (
  SELECT a.station, a.obs_date, any_value(a.max_temperature) - avg(b.max_temperature) AS difference
  FROM placed a JOIN placed b ON a.region = b.region AND a.obs_date = b.obs_date AND a.station <> b.station
  GROUP BY a.station, a.obs_date),
monthly AS (
  SELECT station, CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(difference) AS difference
  FROM differences GROUP BY ALL),
splits AS (
  SELECT s.station, s.month AS break_month, count(*) AS months,
         avg(m.difference) FILTER (m.month >= s.month) - avg(m.difference) FILTER (m.month < s.month) AS shift,
         count(*) FILTER (m.month < s.month) * var_pop(m.difference) FILTER (m.month < s.month)
         + count(*) FILTER (m.month >= s.month) * var_pop(m.difference) FILTER (m.month >= s.month) AS unexplained,
         count(*) * var_pop(m.difference) AS whole,
         min(m.difference) < max(m.difference) AS differ
  FROM monthly s JOIN monthly m ON s.station = m.station
  GROUP BY s.station, s.month HAVING min(m.month) < s.month)
SELECT station, months, break_month, shift, 1 - unexplained / whole AS share
FROM splits WHERE differ
QUALIFY row_number() OVER (PARTITION BY station ORDER BY unexplained, break_month) = 1
