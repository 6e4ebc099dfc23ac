-- The counts of a load.
-- uses: json_inputs, valid_lines, line_anomalies, store_event_upsert
SELECT *, total_processed - valid_count AS rejected_count, valid_count - inserted_count AS duplicate_skipped_count
FROM (
    SELECT count(*) - count(doc) AS bad_line_count, count(doc) AS total_processed,
           (SELECT count(*) FROM valid_lines) AS valid_count,
           (SELECT count(*) FROM store_event_upsert WHERE origin = 'inserted') AS inserted_count,
           (SELECT count(DISTINCT session_id) FROM valid_lines) AS sessions_upserted,
           (SELECT count(*) FROM line_anomalies) AS anomalies_upserted
    FROM json_inputs
    WHERE feed = 'lines'
)
