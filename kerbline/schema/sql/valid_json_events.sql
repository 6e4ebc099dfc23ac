-- The typed events that meet schema V1.
-- uses: json_events, json_errors
SELECT * FROM json_events ANTI JOIN json_errors USING (feed, arrival_seq)
