-- Each lap's figures from all five Gold tables, built at once.
-- uses: gold_lap_performance, gold_tire_performance, gold_fuel_performance, gold_aero_performance, gold_anomaly_summary
SELECT session_id, car_id, lap_number, lap_time_ms, laps.average_speed, laps.fuel_consumed, tire_wear_delta,
       average_downforce, fuel.fuel_consumed AS session_fuel_consumed, coalesce(reported, 0)::BIGINT
              AS reported_anomalies
FROM gold_lap_performance AS laps
JOIN gold_tire_performance USING (session_id, car_id, lap_number)
JOIN gold_aero_performance USING (session_id, car_id, lap_number)
JOIN gold_fuel_performance AS fuel USING (session_id, car_id)
LEFT JOIN (SELECT session_id, car_id, lap_number, sum(anomaly_count) AS reported FROM gold_anomaly_summary GROUP BY ALL)
    USING (session_id, car_id, lap_number)
