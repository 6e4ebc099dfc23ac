-- Missing values per key field.
WITH fields AS (
    SELECT session_id, event_id, car_id, event_time, lap_number, sector_number, throttle, brake, fuel_level, fuel_used,
           fuel_consumption_rate, rain_intensity, track_condition, lap_progress_pct, telemetry.speed, telemetry.rpm,
           telemetry.gear, telemetry.torque, telemetry.engine_temperature, telemetry.engine_load,
           nullif(len(tires.tire_temp), 0) AS tire_temp, nullif(len(tires.tire_wear), 0) AS tire_wear,
           nullif(len(tires.tire_pressure), 0) AS tire_pressure
    FROM bronze_events
)
SELECT field_name, total_events - present AS missing_count, total_events,
       coalesce(100 * missing_count / nullif(total_events, 0), 0) AS missing_pct
FROM (SELECT count(*) AS total_events, count(COLUMNS(*)) FROM fields)
UNPIVOT (present FOR field_name IN (COLUMNS(* EXCLUDE (total_events))))
