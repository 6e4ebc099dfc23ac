-- Two signals per accepted message and one per lap change.
-- uses: tracked_messages, live_anomaly_scores, live_wear_horizon, live_lap_predictions
SELECT signals.*, session_id, car_id, event_id, '1.0.0' AS model_version
FROM (
    SELECT msg_partition, msg_offset, 'ANOMALY' AS signal_type, anomaly_score, severity FROM live_anomaly_scores
    UNION ALL BY NAME
    SELECT msg_partition, msg_offset, 'TIRE_DEGRADATION' AS signal_type, wear_rate_per_lap, remaining_life_laps
    FROM live_wear_horizon
    UNION ALL BY NAME
    SELECT msg_partition, msg_offset, 'LAP_TIME_PREDICTION' AS signal_type, target_lap_number, predicted_lap_time_sec
    FROM live_lap_predictions
) AS signals
JOIN tracked_messages USING (msg_partition, msg_offset)
