-- All violations that a verdict counts.
-- uses: checked_runs, run_total_violations, run_lap_violations, run_stint_violations, run_pit_violations
WITH by_rule AS (
    FROM run_total_violations UNION ALL BY NAME FROM run_lap_violations
    UNION ALL BY NAME FROM run_stint_violations UNION ALL BY NAME FROM run_pit_violations
)
SELECT plan_id, category, constraint_id, lap_number FROM by_rule
UNION ALL
SELECT plan_id, 'CONSISTENCY', 'SIMULATION_INFEASIBLE', NULL FROM checked_runs ANTI JOIN by_rule USING (plan_id)
WHERE NOT is_feasible
