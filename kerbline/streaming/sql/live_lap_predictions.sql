-- The summary of each finished lap and the estimate for the next.
-- uses: tracked_messages
WITH summaries AS (
    SELECT session_id, car_id, lap AS lap_before, count(*) AS messages,
           avg(telemetry.speed) AS average_speed, max(telemetry.speed) AS max_speed,
           avg(telemetry.g_force) AS average_g_force, avg(aerodynamics.downforce) AS average_downforce,
           list_avg(flatten(list(tires.tire_temp))) AS tire_temp_avg, max(list_max(tires.tire_temp)) AS tire_temp_max,
           list_avg(flatten(list(tires.tire_wear))) AS tire_wear_avg, max(list_max(tires.tire_wear)) AS tire_wear_max
    FROM (SELECT *, current_lap AS lap FROM tracked_messages
          UNION ALL SELECT *, lap_before FROM tracked_messages WHERE lap_transition)
    GROUP BY session_id, car_id, lap
)
SELECT msg_partition, msg_offset, lap_before AS completed_lap, current_lap AS target_lap_number,
       summaries.* EXCLUDE (lap_before, messages),
       coalesce(try_cast((doc -> '$.powertrain.fuel_remaining_pct')::VARCHAR AS DOUBLE), 100) AS fuel_remaining_pct,
       least(120, greatest(75, 0.2::DOUBLE * messages)) AS previous_lap_time_sec,
       least(140, greatest(70, 88.5 - 0.15 * (average_speed - 250) + 0.08 * tire_wear_avg
                                    - 0.03 * (100 - fuel_remaining_pct))) AS predicted_lap_time_sec
FROM tracked_messages JOIN summaries USING (session_id, car_id, lap_before)
WHERE lap_transition
