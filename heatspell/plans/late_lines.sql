-- Kept raw lines whose delivery folder month is after the month of their date.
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
kept AS (
  SELECT file_path, line_no, station, obs_date,
         make_date(CAST(regexp_extract(file_path, '(^|/)1[.]0/1[.]0/([0-9]{4})/([0-9]{2})/', 2) AS INTEGER),
                   CAST(regexp_extract(file_path, '(^|/)1[.]0/1[.]0/([0-9]{4})/([0-9]{2})/', 3) AS INTEGER), 1) AS folder_month
  FROM parsed WHERE obs_date IS NOT NULL AND isfinite(temperature))
SELECT file_path, line_no, station, obs_date, folder_month,
       CAST((year(folder_month) * 12 + month(folder_month)) - (year(obs_date) * 12 + month(obs_date)) AS BIGINT) AS months_late
FROM kept
WHERE (year(folder_month) * 12 + month(folder_month)) > (year(obs_date) * 12 + month(obs_date))
