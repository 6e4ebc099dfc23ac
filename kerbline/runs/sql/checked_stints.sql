-- The stints of the checked runs, with 0 and empty text for what is missing.
-- uses: checked_runs, saved_stints
SELECT plan_id, pos, coalesce(stint_id, '') AS stint_id, coalesce(stint_number, 0) AS stint_number,
       coalesce(compound, '') AS compound, coalesce(start_lap, 0) AS start_lap, coalesce(end_lap, 0) AS end_lap
FROM saved_stints SEMI JOIN checked_runs USING (plan_id)
