-- Typed legacy rows without violations, each distinct row once.
WITH typed AS (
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
valid AS (SELECT DISTINCT station, from_inclusive, to_inclusive, duration, number_tropical_days, max_temperature FROM checked WHERE len(violations) = 0)
SELECT station, from_inclusive, to_inclusive, duration, number_tropical_days, max_temperature FROM valid
