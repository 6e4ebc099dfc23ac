-- The landed lines that meet schema V1.
-- uses: valid_json_events
SELECT arrival_seq AS line_id, * FROM valid_json_events WHERE feed = 'lines'
