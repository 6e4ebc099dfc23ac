-- The lap table of the message feed.
-- uses: lap_figures
SELECT * EXCLUDE (feed) FROM lap_figures WHERE feed = 'messages'
