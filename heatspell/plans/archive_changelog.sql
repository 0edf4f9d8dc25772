-- The archive is rebuilt for every delivery month and compared with the month before.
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
kept AS (
  SELECT station, obs_date, temperature,
         CAST(regexp_extract(file_path, '1\.0/1\.0/([0-9]{4})/([0-9]{2})/', 1) || '-' ||
              regexp_extract(file_path, '1\.0/1\.0/([0-9]{4})/([0-9]{2})/', 2) || '-01' AS DATE) AS delivered
  FROM parsed WHERE obs_date IS NOT NULL AND isfinite(temperature)),
months AS (
  SELECT delivered AS delivery_month, lag(delivered) OVER (ORDER BY delivered) AS month_before
  FROM (SELECT DISTINCT delivered FROM kept)),
delivered_maxima AS (
  SELECT station, obs_date, delivered, max(temperature) AS max_temperature
  FROM kept GROUP BY station, obs_date, delivered),
daily AS (
  SELECT delivery_month, station, obs_date, max(max_temperature) AS max_temperature
  FROM months JOIN delivered_maxima ON delivered <= delivery_month
  GROUP BY delivery_month, station, obs_date),
marked AS (
  SELECT *,
         lead(max_temperature) OVER (PARTITION BY delivery_month, station ORDER BY obs_date) AS next_max,
         sum(CASE WHEN max_temperature < 25 THEN 1 ELSE 0 END) OVER (
           PARTITION BY delivery_month, station ORDER BY obs_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM daily),
archives AS (
  SELECT delivery_month, station, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive,
         count(*) AS duration, CAST(count_if(max_temperature >= 30) AS BIGINT) AS number_tropical_days,
         max(max_temperature) AS max_temperature
  FROM marked WHERE max_temperature >= 25 AND run_id > 0
  GROUP BY delivery_month, station, run_id
  HAVING bool_or(next_max < 25) AND count(*) >= 5 AND count_if(max_temperature >= 30) >= 3),
after AS (SELECT a.*, month_before FROM archives a JOIN months USING (delivery_month)),
before AS (
  SELECT a.* EXCLUDE (delivery_month), m.delivery_month
  FROM archives a JOIN months m ON a.delivery_month = m.month_before)
SELECT delivery_month, CASE WHEN b.station IS NULL THEN 'added' ELSE 'changed' END AS change,
       a.station, a.from_inclusive, a.to_inclusive, a.duration, a.number_tropical_days, a.max_temperature
FROM after a LEFT JOIN before b USING (delivery_month, station, from_inclusive)
WHERE b.station IS NULL
   OR (a.to_inclusive, a.duration, a.number_tropical_days, a.max_temperature)
      <> (b.to_inclusive, b.duration, b.number_tropical_days, b.max_temperature)
UNION ALL
SELECT delivery_month, 'removed', station, from_inclusive, to_inclusive, duration,
       number_tropical_days, max_temperature
FROM before ANTI JOIN after USING (delivery_month, station, from_inclusive)
