-- Tire changes to or from an unknown compound.
-- uses: checked_stints
SELECT plan_id, 'COMPOUND' AS category, 'ILLEGAL_COMPOUND_TRANSITION' AS constraint_id, 'HIGH' AS severity,
       start_lap AS lap_number, removed || '->' || compound AS actual
FROM (SELECT *, lag(compound) OVER (PARTITION BY plan_id ORDER BY pos) AS removed FROM checked_stints)
WHERE pos > 1 AND NOT list_has_all(['SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET'], [removed, compound])
