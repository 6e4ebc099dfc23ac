-- The anomaly summary of all three feeds.
-- uses: enriched_events, listed_anomalies
SELECT feed, session_id, car_id, lap_number, anomaly_type, severity,
       count(*) AS anomaly_count, min(event_ts) AS first_occurrence, max(event_ts) AS last_occurrence
FROM enriched_events JOIN listed_anomalies USING (feed, arrival_seq)
GROUP BY ALL
