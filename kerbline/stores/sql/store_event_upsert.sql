-- The event store after a load.
-- uses: valid_lines
SELECT 'stored' AS origin, doc_id AS source_id, event_id, session_id, car_id, event_time, tire_wear FROM store_events
UNION ALL
SELECT 'inserted', line_id, event_id, session_id, car_id, event_time, tires.tire_wear
FROM valid_lines ANTI JOIN store_events USING (event_id)
QUALIFY line_id = min(line_id) OVER (PARTITION BY event_id)
