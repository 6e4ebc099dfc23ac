-- The Silver events numbered and split by time.
-- uses: silver_events
SELECT event_id, event_ts, row_no,
       CASE WHEN row_no <= round_even(n * 70 / 100, 0) THEN 'train'
            WHEN row_no <= round_even(n * 70 / 100, 0) + round_even(n * 15 / 100, 0) THEN 'validation'
            ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (ORDER BY event_ts, event_id) AS row_no, count(*) OVER () AS n FROM silver_events)
