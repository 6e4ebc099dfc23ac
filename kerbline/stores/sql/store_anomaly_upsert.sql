-- The anomaly store after a load.
-- uses: line_anomalies
WITH loaded AS (
    SELECT session_id, event_id,
           if(json_type(anomaly, 'type') = 'VARCHAR', anomaly ->> 'type', 'UNKNOWN_ANOMALY') AS anomaly_type,
           car_id, event_time,
           if(json_type(anomaly, 'severity') = 'VARCHAR', anomaly ->> 'severity', 'HIGH') AS severity,
           if(json_type(anomaly, 'description') = 'VARCHAR', anomaly ->> 'description', 'Telemetry anomaly detected')
               AS description,
           true AS active
    FROM line_anomalies
    QUALIFY row_number() OVER (PARTITION BY session_id, event_id, anomaly_type ORDER BY line_id DESC, place DESC) = 1
)
SELECT *, 'updated' AS merge_action FROM loaded SEMI JOIN store_anomalies USING (session_id, event_id, anomaly_type)
UNION ALL BY NAME
SELECT *, 'inserted' AS merge_action FROM loaded ANTI JOIN store_anomalies USING (session_id, event_id, anomaly_type)
UNION ALL BY NAME
SELECT *, 'kept' AS merge_action FROM store_anomalies ANTI JOIN loaded USING (session_id, event_id, anomaly_type)
