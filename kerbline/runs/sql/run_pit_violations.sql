-- Stops that do not fit the stints, the race or the reported totals.
-- uses: checked_runs, checked_stints, saved_stops
WITH stops AS (
    SELECT plan_id, place, total_laps, coalesce(pit_lap, 0) AS lap, coalesce(duration_sec, 0) AS seconds,
           coalesce(stint_before, 0) AS leaves, coalesce(stint_after, 0) AS enters,
           coalesce(compound_before, '') AS removed, coalesce(compound_after, '') AS fitted
    FROM saved_stops JOIN checked_runs USING (plan_id)
), sides AS (
    SELECT stops.plan_id, lap, unnest([removed != earlier.compound, fitted != later.compound]) AS differs
    FROM stops
    JOIN checked_stints AS earlier ON earlier.plan_id = stops.plan_id AND earlier.pos = leaves
    JOIN checked_stints AS later ON later.plan_id = stops.plan_id AND later.pos = enters
), found(plan_id, constraint_id, lap_number) AS (
    SELECT plan_id, 'PIT_LAP_OUT_OF_BOUNDS', lap FROM stops WHERE lap NOT BETWEEN 1 AND total_laps - 1
    UNION ALL SELECT plan_id, 'DUPLICATE_PIT_LAP', lap FROM stops
           QUALIFY place > min(place) OVER (PARTITION BY plan_id, lap)
    UNION ALL SELECT plan_id, 'PIT_DURATION_TOO_SHORT', lap FROM stops WHERE seconds < 1
    UNION ALL SELECT plan_id, 'PIT_STINT_ORDER_INVALID', lap FROM stops WHERE enters != leaves + 1
    UNION ALL SELECT plan_id, 'COMPOUND_TRANSITION_MISMATCH', lap FROM sides WHERE differs
    UNION ALL SELECT plan_id, 'PIT_COUNT_MISMATCH', NULL FROM checked_runs
           WHERE pit_stop_count != greatest(0, stint_count - 1)
    UNION ALL SELECT plan_id, 'TOTAL_PIT_TIME_MISMATCH', NULL FROM checked_runs LEFT JOIN stops USING (plan_id)
              GROUP BY plan_id, total_pit_time_sec HAVING abs(coalesce(sum(seconds), 0) - total_pit_time_sec) > 0.001
)
SELECT *, 'PIT_STOP' AS category,
       if(constraint_id IN ('PIT_LAP_OUT_OF_BOUNDS', 'DUPLICATE_PIT_LAP', 'PIT_COUNT_MISMATCH'), 'CRITICAL', 'HIGH')
           AS severity
FROM found
