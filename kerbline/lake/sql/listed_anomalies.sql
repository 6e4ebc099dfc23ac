-- The anomalies in the list of every landed event.
-- uses: screened_events
WITH elements AS (
    SELECT feed, arrival_seq, anomaly_flag, unnest(json_extract(try_cast(active_anomalies AS JSON), '$[*]')) AS element
    FROM screened_events
), unwrapped AS (
    SELECT *, if(json_type(element) = 'VARCHAR', try_cast(element ->> '$' AS JSON), element) AS anomaly FROM elements
)
SELECT feed, arrival_seq, anomaly_flag,
       if(json_type(anomaly, 'type') = 'VARCHAR', anomaly ->> 'type', 'UNKNOWN') AS anomaly_type,
       if(json_type(anomaly, 'severity') = 'VARCHAR', anomaly ->> 'severity', 'HIGH') AS severity
FROM unwrapped
WHERE json_type(anomaly) = 'OBJECT'
