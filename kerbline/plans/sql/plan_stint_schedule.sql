-- The planned fuel, wear and stop of every enumerated stint.
-- uses: enumerated_stints
SELECT race_id, canonical_key, stint_number,
       printf('STINT_%02d', stint_number) AS stint_id, compound, start_lap, end_lap,
       greatest(0, race.starting_fuel - 2 * end_lap) AS ending_fuel,
       coalesce(lag(ending_fuel) OVER plan, race.starting_fuel) AS starting_fuel,
       least(100, 1.2::DOUBLE * (end_lap - start_lap + 1)) AS ending_tire_wear,
       CASE WHEN stint_number <= stops THEN pit_stop_loss_sec END AS pit_duration_sec,
       lead(compound) OVER plan AS next_compound
FROM enumerated_stints JOIN race_configs AS race USING (race_id)
WINDOW plan AS (PARTITION BY race_id, canonical_key ORDER BY stint_number)
