-- Every answerable range request with its number of records and earliest start.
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
reqs AS (
  SELECT request_id, station AS req_station, from_inclusive AS from_text, to_inclusive AS to_text,
         CASE WHEN regexp_full_match(from_inclusive, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(from_inclusive, '%Y-%m-%d') AS DATE) END AS req_from,
         CASE WHEN regexp_full_match(to_inclusive, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(to_inclusive, '%Y-%m-%d') AS DATE) END AS req_to
  FROM range_requests),
classified AS (
  SELECT *,
         CASE WHEN from_text IS NOT NULL AND req_from IS NULL THEN 'malformed_from'
              WHEN to_text IS NOT NULL AND req_to IS NULL THEN 'malformed_to'
              WHEN req_from IS NOT NULL AND req_to IS NOT NULL AND req_from >= req_to THEN 'from_not_before_to'
         END AS reason
  FROM reqs),
answers AS (
  SELECT c.request_id, r.station, r.from_inclusive, r.to_inclusive, r.duration,
         r.number_tropical_days, r.max_temperature
  FROM classified c JOIN records r
    ON (c.req_station IS NULL OR r.station = c.req_station)
   AND (c.req_from IS NULL OR r.from_inclusive >= c.req_from)
   AND (c.req_to IS NULL OR r.to_inclusive <= c.req_to)
  WHERE c.reason IS NULL)
SELECT c.request_id, count(a.request_id) AS records, min(a.from_inclusive) AS first_from
FROM classified c LEFT JOIN answers a ON a.request_id = c.request_id
WHERE c.reason IS NULL
GROUP BY c.request_id
