-- Event schema V1, one row per field.
SELECT unnest(string_split(paths, ' ')) AS path, kind, required, low, high, string_split(choices, ' ') AS choices
FROM (VALUES
    ('schema_version', 'string', true, NULL, NULL, '1.0'),
    ('session_id event_id car_id timestamp', 'string', true, NULL, NULL, NULL),
    ('car_name team driver_id driver_name engine_mode', 'string', false, NULL, NULL, NULL),
    ('session_type', 'string', false, NULL, NULL, 'PRACTICE QUALIFYING RACE TEST WIND_TUNNEL BRAKE_TEST TIRE_TEST'),
    ('vehicle_status', 'string', false, NULL, NULL, 'IN_PIT ON_TRACK CRASHED RETIRED'),
    ('weather_state', 'string', false, NULL, NULL, 'DRY LIGHT_RAIN HEAVY_RAIN'),
    ('track_condition', 'string', false, NULL, NULL, 'DRY DAMP WET'),
    ('lap_number lap_time_ms sector_time_ms tires.tire_age_laps', 'integer', false, 0, NULL, NULL),
    ('sector_number', 'integer', false, 1, 3, NULL),
    ('race_position', 'integer', false, 1, 20, NULL),
    ('setup_downforce', 'integer', false, 0, 100, NULL),
    ('setup_engine_mix', 'integer', false, 1, 10, NULL),
    ('throttle brake ers_battery_pct humidity rain_intensity lap_progress_pct', 'number', false, 0, 100, NULL),
    ('braking_intensity performance_index telemetry.engine_load', 'number', false, 0, 100, NULL),
    ('distance_m fuel_consumption_rate fuel_used ers_deployment ers_recovery', 'number', false, 0, NULL, NULL),
    ('average_speed tire_degradation_rate aero_efficiency tire_stress_index', 'number', false, 0, NULL, NULL),
    ('fuel_level', 'number', false, 0, 150, NULL),
    ('vehicle_mass', 'number', false, 500, 1200, NULL),
    ('steering_angle', 'number', false, -360, 360, NULL),
    ('air_temperature track_temperature pos_x pos_z acceleration', 'number', false, NULL, NULL, NULL),
    ('anomaly_flag aerodynamics.drs_active', 'boolean', false, NULL, NULL, NULL),
    ('active_anomalies', 'list', false, NULL, NULL, NULL),
    ('telemetry aerodynamics tires', 'object', true, NULL, NULL, NULL),
    ('telemetry.speed', 'number', true, 0, 400, NULL),
    ('telemetry.g_force', 'number', true, 0, 10, NULL),
    ('telemetry.torque', 'number', true, 0, 2000, NULL),
    ('telemetry.pos_x telemetry.pos_z', 'number', true, NULL, NULL, NULL),
    ('telemetry.rpm', 'number', false, 0, 20000, NULL),
    ('telemetry.engine_temperature', 'number', false, 0, 200, NULL),
    ('telemetry.gear', 'integer', false, -1, 8, NULL),
    ('aerodynamics.wind_speed', 'number', true, 0, 200, NULL),
    ('aerodynamics.drag_coefficient', 'number', true, 0, 2, NULL),
    ('aerodynamics.downforce', 'number', true, 0, 30000, NULL),
    ('aerodynamics.wind_direction', 'number', false, 0, 360, NULL),
    ('aerodynamics.air_density', 'number', false, 0.5, 2, NULL),
    ('tires.tire_temp', 'wheels', true, 0, 250, NULL),
    ('tires.tire_wear', 'wheels', true, 0, 100, NULL),
    ('tires.tire_pressure', 'wheels', false, 10, 40, NULL),
    ('tires.compound', 'string', false, NULL, NULL, 'SOFT MEDIUM HARD INTERMEDIATE WET'),
    ('tires.degradation_rate', 'number', false, 0, NULL, NULL)
) AS fields(paths, kind, required, low, high, choices)
