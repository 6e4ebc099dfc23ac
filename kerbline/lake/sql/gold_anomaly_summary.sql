-- The anomaly summary of bronze_events.
-- uses: lap_anomalies
SELECT * EXCLUDE (feed) FROM lap_anomalies WHERE feed = 'table'
