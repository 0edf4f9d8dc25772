-- Gumbel return levels of each region's yearly maxima; the scale is found by repeated substitution.
WITH RECURSIVE parsed AS (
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
yearly AS (
  SELECT station, max(max_temperature) AS hottest FROM combined
  GROUP BY station, year(obs_date) HAVING count_if(month(obs_date) IN (6, 7, 8)) >= 46),
samples AS (
  SELECT region, list(hottest) AS hottest, avg(hottest) AS mean, count(*) AS station_years
  FROM yearly JOIN stations USING (station) WHERE region IS NOT NULL
  GROUP BY region HAVING min(hottest) < max(hottest)),
scales AS (
  SELECT region, 0 AS step, CAST(1 AS DOUBLE) AS scale FROM samples
  UNION ALL
  -- Half-way to the scale that the present weights imply.
  SELECT region, step + 1, (scale + mean - list_sum(list_transform(hottest, lambda x: x * exp((mean - x) / scale)))
                                        / list_sum(list_transform(hottest, lambda x: exp((mean - x) / scale)))) / 2
  FROM scales JOIN samples USING (region) WHERE step < 200)
SELECT region, return_period, station_years,
       mean - scale * ln(list_avg(list_transform(hottest, lambda x: exp((mean - x) / scale)))) - scale * ln(-ln(1 - 1 / return_period))
         AS temperature
FROM scales JOIN samples USING (region), (SELECT unnest([2, 5, 10, 20, 50, 100]) AS return_period)
WHERE step = 200
