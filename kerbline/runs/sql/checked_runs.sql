-- The runs whose plan exists and has a usable race.
-- uses: usable_races
SELECT plan_runs.* RENAME (total_laps AS reported_laps), usable_races.*, coalesce(len(stints), 0) AS stint_count
FROM plan_runs JOIN race_plans USING (plan_id) JOIN usable_races USING (race_id)
