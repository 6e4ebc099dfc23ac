-- Whether each saved plan is possible in itself.
-- uses: usable_races, saved_stints, saved_stops
WITH faults AS (
    SELECT plan_id, CASE WHEN race_id NOT IN (SELECT race_id FROM usable_races) THEN 1
                         WHEN coalesce(len(stints), 0) = 0 THEN 2 END AS fault
    FROM race_plans
    UNION ALL
    SELECT plan_id, CASE
        WHEN stint_id || compound IS NULL OR list_count([stint_number, start_lap, end_lap, starting_fuel, ending_fuel,
                                                         starting_tire_wear, ending_tire_wear]) < 7 THEN 3
        WHEN compound NOT IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET') THEN 4
        WHEN stint_number < 1 OR start_lap NOT BETWEEN 1 AND end_lap THEN 5
        WHEN NOT (isfinite(starting_fuel + ending_fuel) AND ending_fuel BETWEEN 0 AND starting_fuel) THEN 6
        WHEN NOT (isfinite(starting_tire_wear + ending_tire_wear) AND starting_tire_wear >= 0
                  AND ending_tire_wear BETWEEN starting_tire_wear AND 100) THEN 7 END
    FROM saved_stints
    UNION ALL
    SELECT plan_id, CASE
        WHEN compound_before || compound_after IS NULL
             OR list_count([pit_lap, duration_sec, stint_before, stint_after]) < 4 THEN 8
        WHEN NOT list_has_all(['SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET'], [compound_before,
               compound_after]) THEN 9
        WHEN pit_lap < 1 THEN 10
        WHEN NOT (isfinite(duration_sec) AND duration_sec >= 1) THEN 11
        WHEN stint_before < 1 OR stint_after != stint_before + 1 THEN 12 END
    FROM saved_stops
)
SELECT plan_id, race_id, min(fault) IS NULL AS well_formed,
       ['race', 'no_stints', 'stint_null', 'stint_compound', 'stint_laps', 'stint_fuel', 'stint_wear',
        'pit_null', 'pit_compound', 'pit_lap', 'pit_duration', 'pit_order'][min(fault)] AS reason
FROM race_plans JOIN faults USING (plan_id)
GROUP BY plan_id, race_id
