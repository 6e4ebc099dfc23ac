-- The rows of each Gold table per session.
-- uses: gold_lap_performance, gold_tire_performance, gold_fuel_performance, gold_aero_performance, gold_anomaly_summary
SELECT table_name, session_id, count(*) AS row_count
FROM (
    SELECT 'lap_performance' AS table_name, session_id FROM gold_lap_performance
    UNION ALL SELECT 'tire_performance', session_id FROM gold_tire_performance
    UNION ALL SELECT 'fuel_performance', session_id FROM gold_fuel_performance
    UNION ALL SELECT 'aero_performance', session_id FROM gold_aero_performance
    UNION ALL SELECT 'anomaly_summary', session_id FROM gold_anomaly_summary
)
GROUP BY ALL
