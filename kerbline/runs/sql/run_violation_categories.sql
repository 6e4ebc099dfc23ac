-- Each run's violations per category.
-- uses: checked_runs, run_findings
SELECT plan_id, category, count(constraint_id) AS violation_count
FROM (SELECT plan_id, unnest(['FUEL', 'TIRE', 'STINT', 'PIT_STOP', 'COMPOUND', 'DISTANCE', 'LAP', 'CONSISTENCY'])
       AS category
      FROM checked_runs)
LEFT JOIN run_findings USING (plan_id, category)
GROUP BY ALL
