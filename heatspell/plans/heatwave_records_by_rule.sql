-- Heatwave records under every rule of episode_rules, applied as written.
WITH daily AS (
  SELECT station, CAST(timezone('UTC', obs_ts) AS DATE) AS obs_date,
         max(temperature) AS max_temperature
  FROM readings WHERE isfinite(temperature)
  GROUP BY station, CAST(timezone('UTC', obs_ts) AS DATE)),
per_rule AS (SELECT * FROM daily CROSS JOIN episode_rules),
marked AS (
  SELECT *,
         lead(max_temperature) OVER (PARTITION BY rule_id, station ORDER BY obs_date) AS next_max,
         sum(CASE WHEN max_temperature < warm THEN 1 ELSE 0 END) OVER (
           PARTITION BY rule_id, station ORDER BY obs_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM per_rule)
SELECT rule_id, station, min(obs_date) AS from_inclusive, max(obs_date) AS to_inclusive,
       count(*) AS duration, CAST(count_if(max_temperature >= tropical) AS BIGINT) AS number_tropical_days,
       max(max_temperature) AS max_temperature
FROM marked
WHERE max_temperature >= warm AND run_id > 0
GROUP BY rule_id, station, run_id, warm, tropical, min_days, min_tropical
HAVING bool_or(next_max < warm) AND count(*) >= min_days
   AND count_if(max_temperature >= tropical) >= min_tropical
