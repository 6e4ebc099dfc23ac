-- Speed and temperature over each car's last five accepted messages.
-- uses: tracked_messages
SELECT msg_partition, msg_offset, session_id, car_id, (count(*) OVER recent)::INT AS rolling_count,
       avg(telemetry.speed) OVER recent AS rolling_speed_avg,
       telemetry.speed - first_value(telemetry.speed) OVER recent AS rolling_speed_delta,
       avg(list_avg(tires.tire_temp)) OVER recent AS rolling_temp_avg,
       list_avg(tires.tire_temp) - first_value(list_avg(tires.tire_temp)) OVER recent AS rolling_temp_rate
FROM tracked_messages
WINDOW recent AS (PARTITION BY session_id, car_id ORDER BY arrival_seq ROWS 4 PRECEDING)
