-- The rows of each dataset that the batch job makes of the landed lines.
-- uses: json_inputs, screened_events, lap_figures, lap_anomalies
SELECT 'bad_lines' AS dataset, count(*) AS row_count FROM json_inputs WHERE feed = 'lines' AND doc IS NULL
UNION ALL SELECT 'bronze', count(*) FROM screened_events WHERE feed = 'lines'
UNION ALL SELECT 'quarantine', count(reason) FROM screened_events WHERE feed = 'lines'
UNION ALL SELECT 'duplicates', count(*) FROM screened_events WHERE feed = 'lines' AND reason = 'duplicate'
UNION ALL SELECT 'silver', count(*) FROM screened_events WHERE feed = 'lines' AND reason IS NULL
UNION ALL SELECT unnest(['lap_performance', 'tire_performance', 'aero_performance']), count(*)
          FROM lap_figures WHERE feed = 'lines'
UNION ALL SELECT 'fuel_performance', count(DISTINCT (session_id, car_id)) FROM lap_figures WHERE feed = 'lines'
UNION ALL SELECT 'anomaly_summary', count(*) FROM lap_anomalies WHERE feed = 'lines'
