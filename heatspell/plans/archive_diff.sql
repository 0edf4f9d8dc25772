-- Records added, removed or changed between the raw-file build and the valid legacy rows.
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
marked AS (
  SELECT *,
         lead(max_temperature) OVER (PARTITION BY station ORDER BY obs_date) AS next_max,
         sum(CASE WHEN max_temperature < 25 THEN 1 ELSE 0 END) OVER (
           PARTITION BY station ORDER BY obs_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM raw_daily),
records AS (
  SELECT station, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive,
         count(*) AS duration,
         CAST(count_if(max_temperature >= 30) AS BIGINT) AS number_tropical_days,
         max(max_temperature) AS max_temperature
  FROM marked WHERE max_temperature >= 25 AND run_id > 0
  GROUP BY station, run_id
  HAVING bool_or(next_max < 25) AND count(*) >= 5 AND count_if(max_temperature >= 30) >= 3),
typed AS (
  SELECT station,
         CASE WHEN regexp_full_match(from_inclusive, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(from_inclusive, '%Y-%m-%d') AS DATE) END AS from_inclusive,
         CASE WHEN regexp_full_match(to_inclusive, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(to_inclusive, '%Y-%m-%d') AS DATE) END AS to_inclusive,
         duration, number_tropical_days, CAST(max_temperature AS DOUBLE) AS max_temperature
  FROM legacy_archive),
checked AS (
  SELECT *,
         list_filter([CASE WHEN from_inclusive IS NULL THEN 'missing_from_inclusive' END,
                      CASE WHEN to_inclusive IS NULL THEN 'missing_to_inclusive' END,
                      CASE WHEN duration IS NULL THEN 'missing_duration' END,
                      CASE WHEN number_tropical_days IS NULL THEN 'missing_number_tropical_days' END,
                      CASE WHEN max_temperature IS NULL THEN 'missing_max_temperature' END,
                      CASE WHEN duration < 5 THEN 'duration_below_5' END,
                      CASE WHEN number_tropical_days < 3 THEN 'tropical_below_3' END,
                      CASE WHEN max_temperature < 30.0 THEN 'peak_below_30' END],
                     lambda x: x IS NOT NULL) AS violations
  FROM typed),
valid AS (SELECT DISTINCT station, from_inclusive, to_inclusive, duration, number_tropical_days, max_temperature FROM checked WHERE len(violations) = 0),
old AS (
  SELECT station, from_inclusive, count(*) AS old_rows, max(to_inclusive) AS old_to,
         max(duration) AS old_duration, max(number_tropical_days) AS old_tropical,
         max(round(max_temperature, 1)) AS old_peak
  FROM valid GROUP BY station, from_inclusive),
joined AS (
  SELECT coalesce(n.station, o.station) AS station,
         coalesce(n.from_inclusive, o.from_inclusive) AS from_inclusive,
         CASE WHEN o.station IS NULL THEN 'added'
              WHEN n.station IS NULL THEN 'removed'
              WHEN o.old_rows > 1 OR n.to_inclusive IS DISTINCT FROM o.old_to
                   OR n.duration IS DISTINCT FROM o.old_duration
                   OR n.number_tropical_days IS DISTINCT FROM o.old_tropical
                   OR round(n.max_temperature, 1) IS DISTINCT FROM o.old_peak THEN 'changed' END AS status
  FROM records n FULL OUTER JOIN old o
    ON n.station = o.station AND n.from_inclusive = o.from_inclusive)
SELECT station, from_inclusive, status FROM joined WHERE status IS NOT NULL
