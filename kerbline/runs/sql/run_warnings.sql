-- Every warning of every run.
-- uses: checked_runs, checked_records, checked_stints
SELECT plan_id, 'low_fuel' AS kind, NULL::INT AS lap_number, 'Less than 5 kg of fuel at the flag' AS message
FROM checked_runs WHERE final_fuel_kg >= 0 AND final_fuel_kg < 5
UNION ALL
SELECT DISTINCT plan_id, 'high_wear', race_lap, 'A wheel is worn beyond 80%'
FROM checked_records WHERE len([x FOR x IN wear IF x > 80 AND x <= max_tire_wear]) > 0
UNION ALL
SELECT plan_id, 'long_stint', start_lap, 'Stint of ' || (end_lap - start_lap + 1) || ' laps'
FROM checked_stints WHERE end_lap - start_lap + 1 > 35
UNION ALL
SELECT plan_id, 'reported', NULL, unnest(list_distinct(warnings)) FROM checked_runs
