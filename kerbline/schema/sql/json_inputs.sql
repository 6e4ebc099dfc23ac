-- Every landed line that is not blank and every message, with its JSON object or null.
WITH texts AS (
    SELECT 'lines' AS feed, line_id AS arrival_seq, landed_at AS received_at, line_text AS body,
           NULL::INT AS msg_partition, NULL::BIGINT AS msg_offset, NULL::VARCHAR AS topic
    FROM landing_lines
    WHERE ends_with(file_name, '.jsonl') AND regexp_matches(line_text, '[^ \t\n\v\f\r]')
    UNION ALL
    SELECT 'messages', row_number() OVER (ORDER BY broker_time, msg_partition, msg_offset), broker_time,
           try(decode(payload)), msg_partition, msg_offset, topic
    FROM topic_messages
)
SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN try_cast(body AS JSON) END AS doc
FROM texts
