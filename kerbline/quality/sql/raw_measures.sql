-- One row per event and finite measure, with 0 for an absent one.
WITH wide AS (
    SELECT arrival_seq, session_type, throttle, brake, fuel_level, fuel_used, rain_intensity, telemetry.speed,
           telemetry.rpm, telemetry.torque, telemetry.engine_temperature, telemetry.engine_load, aerodynamics.downforce,
           aerodynamics.drag_coefficient, tires.tire_temp[1] AS tire_temp_fl, tires.tire_wear[1] AS tire_wear_fl,
           tires.tire_pressure[1] AS tire_pressure_fl
    FROM bronze_events
)
SELECT arrival_seq, session_type, measure, coalesce(reading, 0) AS amount
FROM wide UNPIVOT INCLUDE NULLS (reading FOR measure IN (COLUMNS(* EXCLUDE (arrival_seq, session_type))))
WHERE isfinite(coalesce(reading, 0))
