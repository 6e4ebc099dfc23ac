-- Every message that is a JSON object.
-- uses: json_inputs
SELECT msg_partition, msg_offset, if(json_type(doc, 'event_id') = 'VARCHAR', doc ->> 'event_id', NULL) AS event_id,
       json_exists(doc, '$.ping') AS is_ping, body AS document
FROM json_inputs
WHERE feed = 'messages' AND doc IS NOT NULL
