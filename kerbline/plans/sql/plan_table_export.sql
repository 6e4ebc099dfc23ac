-- The flat form of every well-formed plan.
-- uses: tidy_plans
SELECT plan_id, scenario_id, race_id, canonical_key, total_laps, len(driven)::INT AS number_of_stints,
       len(stops)::INT AS number_of_stops, driven[1].compound AS starting_compound,
       to_json([s.compound FOR s IN driven])::VARCHAR AS compound_sequence_json,
       to_json([s.start_lap || '-' || s.end_lap FOR s IN driven])::VARCHAR AS stint_boundaries_json,
       to_json([p.pit_lap FOR p IN stops])::VARCHAR AS pit_laps_json
FROM tidy_plans
