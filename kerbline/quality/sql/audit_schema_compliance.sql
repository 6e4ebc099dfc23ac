-- How many typed events meet schema V1.
WITH ranged AS (
    SELECT *, [
        [lap_number, 0, 'inf'::DOUBLE], [sector_number, 1, 3], [throttle, 0, 100], [brake, 0, 100],
        [fuel_level, 0, 150], [fuel_used, 0, 'inf'::DOUBLE], [fuel_consumption_rate, 0, 'inf'::DOUBLE],
        [rain_intensity, 0, 100], [lap_progress_pct, 0, 100], [telemetry.speed, 0, 400], [telemetry.rpm, 0, 20000],
        [telemetry.gear, -1, 8], [telemetry.torque, 0, 2000], [telemetry.g_force, 0, 10],
        [telemetry.engine_temperature, 0, 200], [telemetry.engine_load, 0, 100], [aerodynamics.wind_speed, 0, 200],
        [aerodynamics.drag_coefficient, 0, 2], [aerodynamics.downforce, 0, 30000],
        [tires.tire_age_laps, 0, 'inf'::DOUBLE]
    ] AS scalars, list_concat(
        [[x, 0, 250] FOR x IN tires.tire_temp],
        [[x, 0, 100] FOR x IN tires.tire_wear],
        [[x, 10, 40] FOR x IN tires.tire_pressure]
    ) AS wheels
    FROM bronze_events
), judged AS (
    SELECT arrival_seq, coalesce(
        schema_version = '1.0' AND session_id != '' AND event_id != '' AND car_id != '' AND event_time IS NOT NULL
        AND coalesce(session_type, 'RACE')
            IN ('PRACTICE', 'QUALIFYING', 'RACE', 'TEST', 'WIND_TUNNEL', 'BRAKE_TEST', 'TIRE_TEST')
        AND coalesce(vehicle_status, 'IN_PIT') IN ('IN_PIT', 'ON_TRACK', 'CRASHED', 'RETIRED')
        AND coalesce(track_condition, 'DRY') IN ('DRY', 'DAMP', 'WET')
        AND coalesce(tires.compound, 'SOFT') IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
        AND list_count([telemetry.speed, telemetry.g_force, telemetry.torque, telemetry.pos_x, telemetry.pos_z,
                        aerodynamics.wind_speed, aerodynamics.drag_coefficient, aerodynamics.downforce]) = 8
        AND len(tires.tire_temp) = 4 AND len(tires.tire_wear) = 4 AND coalesce(len(tires.tire_pressure), 4) = 4
        AND len([r FOR r IN wheels IF r[1] IS NULL]) = 0
        AND len([r FOR r IN list_concat(scalars, wheels) IF NOT isnan(r[1]) AND r[1] NOT BETWEEN r[2] AND r[3]]) = 0,
        false) AS ok
    FROM ranged
)
SELECT count(*) AS total_events, count(*) FILTER (ok) AS valid_count, count(*) FILTER (NOT ok) AS invalid_count,
       coalesce(100 * valid_count / nullif(total_events, 0), 0) AS compliance_rate_pct,
       coalesce(min(arrival_seq, 5) FILTER (NOT ok), []) AS first_invalid
FROM judged
