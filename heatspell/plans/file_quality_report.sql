-- Per raw file: lines, kept lines and rejected lines per reason.
WITH parsed AS (
  SELECT file_path, line_no, value,
         rtrim(substr(value, 22, 20), ' ') AS station,
         substr(value, 1, 10) AS date_text,
         CASE WHEN regexp_full_match(substr(value, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(value, 1, 10), '%Y-%m-%d') AS DATE) END AS obs_date,
         rtrim(substr(value, 310, 20), ' ') AS temperature_text,
         CASE WHEN regexp_full_match(rtrim(substr(value, 310, 20), ' '),
                                     '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
                   OR rtrim(substr(value, 310, 20), ' ') IN ('NaN', 'Infinity', '+Infinity', '-Infinity')
              THEN try_cast(rtrim(substr(value, 310, 20), ' ') AS DOUBLE) END AS temperature
  FROM raw_lines
  WHERE NOT starts_with(value, '#')),
classified AS (
  SELECT r.file_path, r.line_no,
         CASE WHEN starts_with(r.value, '#') THEN 'comment'
              WHEN length(r.value) = 0 THEN 'empty'
              WHEN p.obs_date IS NULL THEN 'bad_date'
              WHEN p.temperature_text = '' THEN 'missing_temperature'
              WHEN p.temperature IS NULL THEN 'bad_temperature'
              WHEN NOT isfinite(p.temperature) THEN 'non_finite' END AS reason
  FROM raw_lines r LEFT JOIN parsed p ON p.file_path = r.file_path AND p.line_no = r.line_no)
SELECT file_path, count(*) AS lines,
       CAST(count_if(reason IS NULL) AS BIGINT) AS kept,
       CAST(count_if(reason = 'comment') AS BIGINT) AS comment,
       CAST(count_if(reason = 'empty') AS BIGINT) AS empty,
       CAST(count_if(reason = 'bad_date') AS BIGINT) AS bad_date,
       CAST(count_if(reason = 'missing_temperature') AS BIGINT) AS missing_temperature,
       CAST(count_if(reason = 'bad_temperature') AS BIGINT) AS bad_temperature,
       CAST(count_if(reason = 'non_finite') AS BIGINT) AS non_finite
FROM classified GROUP BY file_path
