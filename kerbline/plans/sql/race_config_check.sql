-- Whether each race's settings are usable.
SELECT race_id,
       CASE WHEN race_id = '' THEN 'race_id'
            WHEN total_laps < 1 THEN 'total_laps'
            WHEN NOT (isfinite(starting_fuel) AND starting_fuel > 0) THEN 'starting_fuel'
            WHEN NOT (isfinite(pit_stop_loss_sec) AND pit_stop_loss_sec > 0) THEN 'pit_stop_loss_sec'
            WHEN NOT (isfinite(max_tire_wear) AND max_tire_wear > 0 AND max_tire_wear <= 100) THEN 'max_tire_wear'
            WHEN min_stint_laps NOT BETWEEN 1 AND total_laps THEN 'min_stint_laps'
            WHEN max_stops < 0 THEN 'max_stops'
            WHEN pit_step_laps < 1 THEN 'pit_step_laps'
            WHEN upper(weather_mode) NOT IN ('DRY', 'WET', 'MIXED') THEN 'weather_mode' END AS reason,
       reason IS NULL AS usable,
       CASE WHEN usable THEN if(upper(weather_mode) = 'WET', [], ['SOFT', 'MEDIUM', 'HARD'])
                             || if(upper(weather_mode) = 'DRY', [], ['INTERMEDIATE', 'WET']) END AS allowed_compounds
FROM race_configs
