-- How the search went for each race.
-- uses: race_config_check, plan_enumeration_audit, enumerated_totals
SELECT race_id, CASE WHEN NOT usable THEN 'unusable' WHEN over_limit THEN 'over_limit' ELSE 'searched' END AS status,
       coalesce(candidate_count, 0) AS candidate_count,
       if(over_limit, candidate_count::BIGINT, count(finishes)) AS total_plans,
       if(over_limit, NULL, count(*) FILTER (finishes)) AS valid_plans,
       if(over_limit, NULL, count(*) FILTER (NOT finishes)) AS excluded_plans
FROM race_config_check LEFT JOIN plan_enumeration_audit USING (race_id) LEFT JOIN enumerated_totals USING (race_id)
GROUP BY race_id, usable, over_limit, plan_enumeration_audit.candidate_count
