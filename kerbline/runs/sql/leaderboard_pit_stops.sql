-- The stops of every ranked run.
-- uses: run_ranking, saved_stops
SELECT race_id, plan_rank, plan_id, place::INT AS stop_number, pit_lap, duration_sec,
       coalesce(compound_before, '') AS compound_before, coalesce(compound_after, '') AS compound_after,
       coalesce(stint_before, 0) AS stint_before, coalesce(stint_after, 0) AS stint_after
FROM run_ranking JOIN saved_stops USING (plan_id)
