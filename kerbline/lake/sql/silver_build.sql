-- The identifiers and measures of the Silver rows.
-- uses: silver_events
SELECT * EXCLUDE (tires, anomaly_flag, active_anomalies) FROM silver_events
