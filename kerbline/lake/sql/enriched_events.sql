-- The Silver rows of all three feeds.
-- uses: screened_events
WITH picked AS (
    SELECT feed, event_id, arrival_seq, session_id, car_id, driver_id, coalesce(lap_number, 1) AS lap_number, event_ts,
           tires, anomaly_flag, active_anomalies, fuel_level,
           if(telemetry IS NULL, speed, telemetry.speed) AS speed_kmh,
           if(telemetry IS NULL, rpm, telemetry.rpm) AS rpm,
           if(telemetry IS NULL, torque, telemetry.torque) AS torque,
           if(telemetry IS NULL, g_force, telemetry.g_force) AS g_force,
           if(aerodynamics IS NULL, downforce, aerodynamics.downforce) AS downforce,
           if(aerodynamics IS NULL, drag_coefficient, aerodynamics.drag_coefficient) AS drag_coefficient,
           if(aerodynamics IS NULL, wind_speed, aerodynamics.wind_speed) AS wind_speed
    FROM screened_events
    WHERE reason IS NULL
), filled AS (
    SELECT * REPLACE (
        if(isfinite(speed_kmh), speed_kmh, 0) AS speed_kmh,
        if(isfinite(rpm), rpm, 0) AS rpm,
        if(isfinite(torque), torque, 0) AS torque,
        if(isfinite(g_force), g_force, 1) AS g_force,
        if(isfinite(downforce), downforce, 0) AS downforce,
        if(isfinite(drag_coefficient), drag_coefficient, 0.35) AS drag_coefficient,
        if(isfinite(wind_speed), wind_speed, 0) AS wind_speed,
        if(isfinite(fuel_level), fuel_level, 0) AS fuel_level)
    FROM picked
)
SELECT *,
       speed_kmh / 3.6 AS speed_ms,
       coalesce(speed_ms - lag(speed_ms) OVER (PARTITION BY feed, session_id ORDER BY event_ts, event_id), 0)
           AS acceleration_estimate,
       coalesce(downforce / nullif(speed_ms ** 2 * drag_coefficient + 0.00001, 0), 0) AS aero_efficiency,
       coalesce(list_avg(tires.tire_temp), 95) AS tire_temp_avg,
       coalesce(list_max(tires.tire_temp), 95) AS tire_temp_max,
       coalesce(list_avg(tires.tire_wear), 0) AS tire_wear_avg,
       coalesce(list_max(tires.tire_wear), 0) AS tire_wear_max,
       tire_temp_avg / 100 * (1 + tire_wear_avg / 100) * speed_ms AS tire_stress_index,
       fuel_level / 110 * 100 AS fuel_remaining_pct
FROM filled
