-- The objects in the anomaly lists of valid, flagged lines.
-- uses: valid_lines
SELECT *
FROM (
    SELECT line_id, session_id, event_id, car_id, event_time,
           unnest(json_extract(doc, '$.active_anomalies[*]')) AS anomaly,
           generate_subscripts(json_extract(doc, '$.active_anomalies[*]'), 1) AS place
    FROM valid_lines
    WHERE anomaly_flag
)
WHERE json_type(anomaly) = 'OBJECT'
