-- Each episode rule with its inconsistencies, in a fixed order.
SELECT rule_id, rule_name,
       list_filter([CASE WHEN tropical < warm THEN 'tropical_below_warm' END,
                    CASE WHEN min_tropical > min_days THEN 'min_tropical_above_min_days' END,
                    CASE WHEN min_days < 1 THEN 'min_days_below_1' END,
                    CASE WHEN min_tropical < 0 THEN 'min_tropical_below_0' END], lambda x: x IS NOT NULL) AS problems
FROM episode_rules
