-- Records over maxima estimated at grid points from all stations within 50 km.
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
distances AS (
  SELECT station, lat_tenths, lon_tenths, greatest(1, 2 * 6371 * asin(sqrt(
           sin(radians(lat_tenths / 10 - latitude) / 2) ** 2 + cos(radians(lat_tenths / 10)) * cos(radians(latitude))
           * sin(radians(lon_tenths / 10 - longitude) / 2) ** 2))) AS km
  FROM stations, (SELECT CAST(unnest(range(507, 536)) AS INT) AS lat_tenths), (SELECT CAST(unnest(range(33, 73)) AS INT) AS lon_tenths)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
estimates AS (
  SELECT lat_tenths, lon_tenths, obs_date, round(sum(max_temperature / km ** 2) / sum(1 / km ** 2), 3) AS max_temperature
  FROM combined JOIN distances USING (station) WHERE km <= 50
  GROUP BY lat_tenths, lon_tenths, obs_date),
marked AS (
  SELECT *,
         lead(max_temperature) OVER (PARTITION BY lat_tenths, lon_tenths ORDER BY obs_date) AS next_max,
         sum(CASE WHEN max_temperature < 25 THEN 1 ELSE 0 END) OVER (
           PARTITION BY lat_tenths, lon_tenths ORDER BY obs_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM estimates)
SELECT lat_tenths, lon_tenths, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive, count(*) AS duration,
       CAST(count_if(max_temperature >= 30) AS BIGINT) AS number_tropical_days, max(max_temperature) AS max_temperature
FROM marked WHERE max_temperature >= 25 AND run_id > 0
GROUP BY lat_tenths, lon_tenths, run_id
HAVING bool_or(next_max < 25) AND count(*) >= 5 AND count_if(max_temperature >= 30) >= 3
