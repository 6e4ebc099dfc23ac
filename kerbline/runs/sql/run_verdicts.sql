-- One verdict per checked run.
-- uses: checked_runs, run_findings, run_warnings
SELECT plan_id, race_id, coalesce(broken, 0) AS violation_count, coalesce(warned, 0) AS warning_count,
       violation_count = 0 AS valid, first_constraint_id,
       CASE WHEN violation_count > 0 THEN 'CRITICAL_VIOLATION' WHEN warning_count > 0 THEN 'WARNING' ELSE 'NONE' END
           AS severity
FROM checked_runs
LEFT JOIN (SELECT plan_id, count(*) AS broken,
                  first(constraint_id ORDER BY coalesce(lap_number, -1), category, constraint_id) AS first_constraint_id
           FROM run_findings GROUP BY plan_id) USING (plan_id)
LEFT JOIN (SELECT plan_id, count(*) AS warned FROM run_warnings GROUP BY plan_id) USING (plan_id)
