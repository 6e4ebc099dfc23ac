-- Lap, stint length and compound after every accepted message.
-- uses: tracked_messages
SELECT msg_partition, msg_offset, session_id, car_id, event_id, current_lap, lap_transition, stint_lap, compound
FROM tracked_messages
