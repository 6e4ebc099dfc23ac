-- The outcome of every message.
-- uses: json_inputs, json_errors
SELECT msg_partition, msg_offset,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN json_exists(doc, '$.ping') THEN 'ping'
            WHEN errors > 0 THEN 'invalid' ELSE 'accepted' END AS outcome,
       if(outcome = 'invalid', errors, 0)::INT AS error_count,
       if(outcome = 'accepted', doc ->> 'event_id', NULL) AS event_id
FROM json_inputs
LEFT JOIN (SELECT feed, arrival_seq, count(*) AS errors FROM json_errors GROUP BY ALL) USING (feed, arrival_seq)
WHERE feed = 'messages'
