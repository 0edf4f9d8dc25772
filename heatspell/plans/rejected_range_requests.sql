-- Range requests that cannot be answered, with the first reason that applies.
WITH reqs AS (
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
  FROM reqs)
SELECT request_id, reason FROM classified WHERE reason IS NOT NULL
