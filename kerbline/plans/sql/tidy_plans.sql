-- The well-formed plans with their race, their stints in driving order and their key.
-- uses: plan_input_check, usable_races, saved_stints
SELECT plan_id, usable_races.*, driven, coalesce(pit_stops, []) AS stops,
       array_to_string([s.compound || ':' || s.start_lap || '-' || s.end_lap FOR s IN driven], '|') AS canonical_key,
       'SCN_' || left(sha256(race_id || '::' || canonical_key), 12) AS scenario_id
FROM race_plans
JOIN plan_input_check USING (plan_id, race_id)
JOIN usable_races USING (race_id)
JOIN (SELECT plan_id, list(saved_stints ORDER BY pos) AS driven FROM saved_stints GROUP BY plan_id) USING (plan_id)
WHERE well_formed
