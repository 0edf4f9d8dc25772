-- Records with the regional heatwave linked by overlaps; every pair of records is compared.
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
marked AS (
  SELECT *,
         lead(max_temperature) OVER (PARTITION BY station ORDER BY obs_date) AS next_max,
         sum(CASE WHEN max_temperature < 25 THEN 1 ELSE 0 END) OVER (
           PARTITION BY station ORDER BY obs_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM combined),
records AS (
  SELECT station, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive,
         count(*) AS duration,
         CAST(count_if(max_temperature >= 30) AS BIGINT) AS number_tropical_days,
         max(max_temperature) AS max_temperature
  FROM marked WHERE max_temperature >= 25 AND run_id > 0
  GROUP BY station, run_id
  HAVING bool_or(next_max < 25) AND count(*) >= 5 AND count_if(max_temperature >= 30) >= 3),
placed AS (
  SELECT r.station, from_inclusive, to_inclusive, max_temperature, region
  FROM records r LEFT JOIN stations s ON r.station = s.station),
pairs AS (
  SELECT a.station, a.from_inclusive, b.station AS other, b.from_inclusive AS other_from
  FROM placed a JOIN placed b
    ON a.region = b.region AND a.station <> b.station
   AND a.from_inclusive <= b.to_inclusive AND b.from_inclusive <= a.to_inclusive),
linked AS (
  SELECT station, from_inclusive, station AS member, from_inclusive AS member_from FROM placed
  UNION
  SELECT l.station, l.from_inclusive, p.other, p.other_from
  FROM linked l JOIN pairs p ON l.member = p.station AND l.member_from = p.from_inclusive),
heatwaves AS (
  SELECT l.station, l.from_inclusive, min(m.from_inclusive) AS heatwave_from,
         max(m.to_inclusive) AS heatwave_to, count(DISTINCT m.station) AS stations
  FROM linked l JOIN placed m ON l.member = m.station AND l.member_from = m.from_inclusive
  GROUP BY l.station, l.from_inclusive)
SELECT p.station, p.from_inclusive, p.to_inclusive, p.max_temperature, p.region,
       heatwave_from, heatwave_to, stations,
       (SELECT count(*) FROM pairs x
        WHERE x.station = p.station AND x.from_inclusive = p.from_inclusive) AS overlapping_records
FROM placed p JOIN heatwaves h ON p.station = h.station AND p.from_inclusive = h.from_inclusive
