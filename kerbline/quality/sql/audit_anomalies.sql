-- The anomalies of flagged events per type.
-- uses: listed_anomalies
SELECT anomaly_type, count(*) AS anomaly_count,
       (SELECT count(*) FROM bronze_events WHERE anomaly_flag) AS anomalous_events,
       (SELECT count(*) FROM bronze_events) AS total_events,
       (SELECT 100 * count(*) FILTER (anomaly_flag) / count(*) FROM bronze_events) AS anomaly_rate_pct
FROM listed_anomalies
WHERE feed = 'table' AND anomaly_flag
GROUP BY anomaly_type
