-- The landed lines as typed events.
-- uses: json_events
SELECT arrival_seq AS line_id, event_id, session_id, car_id, team, event_time, event_date, lap_number, throttle,
       telemetry.speed AS speed, telemetry.rpm AS rpm, tires.tire_wear AS tire_wear
FROM json_events
WHERE feed = 'lines'
