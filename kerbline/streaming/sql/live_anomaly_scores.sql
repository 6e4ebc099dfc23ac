-- The rule-based score of every accepted message.
-- uses: tracked_messages
WITH terms AS (
    SELECT *, (list_max(tires.tire_temp) - 110) / 30 AS hot, (list_max(tires.tire_wear) - 60) / 40 AS worn,
           if(telemetry.speed > 360, 0.5, 0) AS fast
    FROM tracked_messages
)
SELECT msg_partition, msg_offset, session_id, car_id, event_id,
       least(1, greatest(0, hot, worn, fast)) AS anomaly_score,
       anomaly_score >= 0.5 AS is_anomaly,
       CASE WHEN anomaly_score >= 0.85 THEN 'CRITICAL' WHEN anomaly_score >= 0.6 THEN 'WARNING'
            WHEN anomaly_score >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       coalesce(nullif(if(hot > 0, ['tire_temp_peak'], []) || if(worn > 0, ['tire_wear_limit'], [])
                       || if(fast > 0, ['speed_out_of_range'], []), []), ['nominal_telemetry']) AS contributing_signals
FROM terms
