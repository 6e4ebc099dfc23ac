-- The Silver rows of bronze_events.
-- uses: enriched_events
SELECT * EXCLUDE (feed) FROM enriched_events WHERE feed = 'table'
