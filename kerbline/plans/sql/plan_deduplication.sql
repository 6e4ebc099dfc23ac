-- One saved plan per strategy and race.
-- uses: tidy_plans
SELECT race_id, canonical_key, scenario_id, min(plan_id) AS kept_plan_id, count(*) - 1 AS duplicates_removed
FROM tidy_plans
GROUP BY ALL
