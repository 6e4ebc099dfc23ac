-- The rejected rows of bronze_events.
-- uses: screened_events
SELECT arrival_seq, event_id, reason FROM screened_events WHERE feed = 'table' AND reason IS NOT NULL
