-- Maxima far from the median of the five nearest stations of the date, by comparing all pairs.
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
  SELECT c.*, radians(latitude) AS lat, radians(longitude) AS lon FROM combined c JOIN stations s ON c.station = s.station
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.station, a.obs_date, a.max_temperature, b.max_temperature AS near_temperature,
         row_number() OVER (PARTITION BY a.station, a.obs_date ORDER BY round(2 * 6371 * asin(sqrt(least(1,
           sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))), 6), b.station) AS nth
  FROM placed a JOIN placed b ON a.obs_date = b.obs_date AND a.station <> b.station)
SELECT station, obs_date, any_value(max_temperature) AS max_temperature, median(near_temperature) AS expected
FROM pairs WHERE nth <= 5
GROUP BY station, obs_date
HAVING count(*) = 5 AND abs(round(any_value(max_temperature) - median(near_temperature), 2)) > 10
