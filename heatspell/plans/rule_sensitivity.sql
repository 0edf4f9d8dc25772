-- Per rule: records, distinct stations, heatwave days and the longest record (zero counts when none).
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
  FROM per_rule),
records AS (
  SELECT rule_id, station, count(*) AS duration
  FROM marked
  WHERE max_temperature >= warm AND run_id > 0
  GROUP BY rule_id, station, run_id, warm, tropical, min_days, min_tropical
  HAVING bool_or(next_max < warm) AND count(*) >= min_days
     AND count_if(max_temperature >= tropical) >= min_tropical)
SELECT r.rule_id, r.rule_name, count(x.rule_id) AS records, count(DISTINCT x.station) AS stations,
       CAST(coalesce(sum(x.duration), 0) AS BIGINT) AS heatwave_days, max(x.duration) AS longest
FROM episode_rules r LEFT JOIN records x ON x.rule_id = r.rule_id
GROUP BY r.rule_id, r.rule_name
