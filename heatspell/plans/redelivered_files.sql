-- Pairs of distinct raw files whose lines hold the same observations, compared line by line.
WITH parsed AS (
  SELECT file_path, line_no, value,
         rtrim(substr(value, 22, 20), ' ') AS station,
         CASE WHEN regexp_full_match(substr(value, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) END AS obs_date,
         CASE WHEN regexp_full_match(rtrim(substr(value, 310, 20), ' '),
                                     '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   OR rtrim(substr(value, 310, 20), ' ') IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
              THEN try_cast(rtrim(substr(value, 310, 20), ' ') AS DOUBLE) END AS temperature
  FROM raw_lines),
content AS (
  SELECT file_path, line_no, value,
         CASE WHEN NOT starts_with(value, '#') AND obs_date IS NOT NULL AND isfinite(temperature)
              THEN {'s': station, 'd': obs_date, 't': temperature} END AS observation
  FROM parsed),
files AS (
  SELECT file_path, count(*) AS lines, count(observation) AS observations FROM content GROUP BY file_path),
pairs AS (
  SELECT a.file_path AS file_a, b.file_path AS file_b, a.lines, a.observations
  FROM files a JOIN files b
    ON a.lines = b.lines AND a.observations = b.observations AND a.file_path < b.file_path),
agreeing AS (
  SELECT file_a, file_b, lines, count(*) AS n
  FROM pairs
  JOIN content x ON x.file_path = file_a
  JOIN content y ON y.file_path = file_b AND y.line_no = x.line_no
   AND x.observation IS NOT DISTINCT FROM y.observation AND (observations > 0 OR x.value = y.value)
  GROUP BY file_a, file_b, lines)
SELECT file_a, file_b, lines FROM agreeing WHERE n = lines
