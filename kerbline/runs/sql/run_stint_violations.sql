-- Gaps, overlaps, short stints and illegal compounds.
-- uses: checked_runs, checked_stints
WITH driven AS (
    SELECT *, lag(end_lap) OVER (PARTITION BY plan_id ORDER BY pos) AS end_before,
           min(pos) OVER (PARTITION BY plan_id, stint_id) AS first_use,
           compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') AS known
    FROM checked_stints JOIN checked_runs USING (plan_id)
), found(plan_id, constraint_id, lap_number) AS (
    SELECT plan_id, 'EMPTY_STINT_SUMMARY', NULL FROM checked_runs WHERE stint_count = 0
    UNION ALL SELECT plan_id, 'STINT_END_LAP_INVALID', end_lap FROM driven
           WHERE pos = stint_count AND end_lap != total_laps
    UNION ALL SELECT plan_id, 'DUPLICATE_STINT_ID', NULL FROM driven WHERE pos > first_use
    UNION ALL SELECT plan_id, 'STINT_START_LAP_INVALID', start_lap FROM driven WHERE pos = 1 AND start_lap != 1
    UNION ALL SELECT plan_id, 'STINT_TOO_SHORT', start_lap FROM driven WHERE end_lap - start_lap + 1 < min_stint_laps
    UNION ALL SELECT plan_id, 'STINT_GAP', start_lap FROM driven WHERE start_lap > end_before + 1
    UNION ALL SELECT plan_id, 'STINT_OVERLAP', start_lap FROM driven WHERE start_lap <= end_before
    UNION ALL SELECT plan_id, if(known, 'WEATHER_COMPOUND_ILLEGAL', 'UNKNOWN_COMPOUND'), NULL FROM driven
              WHERE NOT list_contains(allowed_compounds, compound)
    UNION ALL SELECT plan_id, 'DRY_RACE_SINGLE_COMPOUND_POLICY', NULL FROM driven WHERE dry
              GROUP BY plan_id HAVING count(*) > 1 AND count(DISTINCT compound) FILTER (known) < 2
)
SELECT *, if(constraint_id LIKE '%COMPOUND%', 'COMPOUND', 'STINT') AS category,
       if(constraint_id IN ('DUPLICATE_STINT_ID', 'STINT_TOO_SHORT', 'DRY_RACE_SINGLE_COMPOUND_POLICY'), 'HIGH',
              'CRITICAL')
           AS severity
FROM found
