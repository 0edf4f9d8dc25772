-- Days in spells of six or more days above the 90th percentile of the station and calendar day.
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
numbered AS (
  SELECT *, CASE WHEN month(obs_date) = 2 AND day(obs_date) = 29 THEN 59
                 ELSE dayofyear(make_date(2023, month(obs_date), day(obs_date))) END AS calendar_day
  FROM combined),
samples AS (
  SELECT d.station, d.obs_date, d.max_temperature, s.max_temperature AS other,
         row_number() OVER (PARTITION BY d.station, d.obs_date ORDER BY s.max_temperature) AS place,
         count(*) OVER (PARTITION BY d.station, d.obs_date) AS size
  FROM numbered d JOIN numbered s ON d.station = s.station
   AND least(abs(d.calendar_day - s.calendar_day), 365 - abs(d.calendar_day - s.calendar_day)) <= 2),
judged AS (
  SELECT station, obs_date, max_temperature > min(other) FILTER (10 * place >= 9 * size) AS hot
  FROM samples GROUP BY station, obs_date, max_temperature),
marked AS (
  SELECT *, sum(CASE WHEN hot THEN 0 ELSE 1 END) OVER (
              PARTITION BY station ORDER BY obs_date
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell
  FROM judged),
spells AS (SELECT *, count_if(hot) OVER (PARTITION BY station, spell) AS spell_length FROM marked)
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, count(*) AS observed_days,
       CAST(count_if(hot) AS BIGINT) AS hot_days,
       CAST(count_if(hot AND spell_length >= 6) AS BIGINT) AS spell_days
FROM spells GROUP BY station, year(obs_date)
