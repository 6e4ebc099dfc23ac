-- The messages with an event id as typed events.
-- uses: json_events
SELECT msg_partition, msg_offset, topic, received_at AS broker_time, event_id, session_id, car_id, event_time,
       event_date, lap_number, telemetry.speed AS speed, telemetry.rpm AS rpm
FROM json_events
WHERE feed = 'messages' AND event_id != ''
