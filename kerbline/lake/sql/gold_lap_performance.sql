-- The lap table of bronze_events.
-- uses: lap_figures
SELECT * EXCLUDE (feed) FROM lap_figures WHERE feed = 'table'
